-- Top 10 rows of a CTE named q by kg after repricing at the latest cost, then a total row when any row qualifies.
priced AS (
  SELECT q.*, coalesce(CAST(q.kg * lp.unit_price_usd AS DECIMAL(38, 6)), 0) AS usd
  FROM q LEFT JOIN latest_price lp ON lp.product_group = q.product_group
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY kg DESC NULLS LAST, opportunity_id, project,
           final_customer NULLS FIRST, product_group) AS INTEGER) AS rank
  FROM priced
),
totals AS (
  SELECT count(*) AS n_rows, CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)) AS kg,
         CAST(coalesce(sum(usd), 0) AS DECIMAL(38, 6)) AS usd
  FROM priced HAVING count(*) > 0
),
