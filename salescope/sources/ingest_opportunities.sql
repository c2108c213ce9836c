-- Raw CRM lines with the yes/no flags as booleans.
SELECT opportunity_id, project, customer, final_customer, product_group, principal, business_unit, application,
       salesperson,
       CASE WHEN is_substitute = 'Sim' THEN true WHEN is_substitute = 'Não' THEN false END AS is_substitute,
       CASE WHEN is_consultant = 'Sim' THEN true WHEN is_consultant = 'Não' THEN false END AS is_consultant,
       status, status_reason, sample_status, kg, value_usd, created_at, expected_close_at, closed_at, sample_sent_at
FROM raw_opportunities
