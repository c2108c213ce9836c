-- Per customer, the five never-bought product groups that most buyers of one of its products also buy.
WITH
-- splice: _sales
pairs AS (
  SELECT customer, product_group, coalesce(sum(kg), 0) > 0 AS buys
  FROM sales WHERE customer IS NOT NULL AND product_group IS NOT NULL GROUP BY ALL
),
bought AS (SELECT customer, product_group FROM pairs WHERE buys),
buyers AS (SELECT product_group, count(*) AS n FROM bought GROUP BY ALL),
rates AS (
  SELECT x.product_group AS a, y.product_group AS b, count(*) / any_value(n.n) AS rate
  FROM bought x JOIN bought y ON x.customer = y.customer AND x.product_group <> y.product_group
  JOIN buyers n ON n.product_group = x.product_group
  GROUP BY ALL HAVING count(*) >= 5
),
offers AS (
  SELECT o.customer, r.b AS product_group, r.a AS because_of, r.rate AS confidence
  FROM bought o JOIN rates r ON r.a = o.product_group
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.customer = o.customer AND p.product_group = r.b)
  QUALIFY row_number() OVER (PARTITION BY o.customer, r.b ORDER BY r.rate DESC, r.a) = 1
)
SELECT customer, CAST(row_number() OVER (PARTITION BY customer ORDER BY confidence DESC, product_group) AS INTEGER) AS rank,
       product_group, because_of, confidence
FROM offers
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY confidence DESC, product_group) <= 5
