"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
works on whole tables and whole texts. :mod:`salescope.llm.jobs` runs each of
them on a folder of tables with its production parameters.
"""
