-- Sales and returns with their month key, as a CTE named sales.
sales AS (
  SELECT *, make_date(year, month, 1) AS month_start
  FROM ledger
  WHERE movement_type IN ('V-Venda', 'D-Devolução de venda')
),
