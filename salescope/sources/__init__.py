"""Readers and writers for the ERP, CRM, purchase and contact exports."""
