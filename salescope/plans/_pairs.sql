-- Customer and product group pairs of all principals with their first sale month and lifetime kg, as a CTE named pairs.
pairs AS (
  SELECT customer, product_group, min(make_date(year, month, 1)) AS first_month, coalesce(sum(kg), 0) AS kg
  FROM ledger
  WHERE movement_type IN ('V-Venda', 'D-Devolução de venda') AND principal IN (SELECT principal FROM principals)
    AND customer IS NOT NULL AND product_group IS NOT NULL
  GROUP BY customer, product_group
),
