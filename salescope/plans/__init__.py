"""Report plans: each report is a function of DataFrames and parameters returning a DataFrame."""
