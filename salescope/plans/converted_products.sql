-- Pairs first sold in January..September 2025, lifetime kg repriced at the latest cost; top 10 by kg and a total.
WITH
-- splice: _pairs
-- splice: _latest_price
priced AS (
  SELECT p.customer, p.product_group, p.kg, coalesce(CAST(p.kg * lp.unit_price_usd AS DECIMAL(38, 6)), 0) AS usd
  FROM pairs p LEFT JOIN latest_price lp ON lp.product_group = p.product_group
  WHERE p.first_month >= DATE '2025-01-01' AND p.first_month < DATE '2025-10-01'
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY kg DESC NULLS LAST, customer, product_group) AS INTEGER) AS rank
  FROM priced
)
SELECT rank, false AS is_total, customer, product_group, CAST(kg AS DECIMAL(28, 2)) AS kg, usd,
       CAST(NULL AS BIGINT) AS n_rows
FROM ranked WHERE rank <= 10
UNION ALL
SELECT NULL, true, NULL, NULL, CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)),
       CAST(coalesce(sum(usd), 0) AS DECIMAL(38, 6)), count(*)
FROM priced HAVING count(*) > 0
