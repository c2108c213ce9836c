-- Pairs first sold in 2025 per quarter of the first month: count, lifetime kg and same-quarter kg of any year.
WITH
-- splice: _pairs
quarter_sales AS (
  SELECT customer, product_group, quarter(make_date(year, month, 1)) AS quarter, sum(kg) AS quarter_kg
  FROM ledger
  WHERE movement_type IN ('V-Venda', 'D-Devolução de venda') AND customer IS NOT NULL AND product_group IS NOT NULL
  GROUP BY ALL
),
firsts AS (
  SELECT p.*, quarter(first_month) AS quarter FROM pairs p WHERE year(first_month) = 2025
),
per AS (
  SELECT f.quarter, count(*) AS pairs, sum(f.kg) AS lifetime_kg, sum(q.quarter_kg) AS quarter_kg
  FROM firsts f LEFT JOIN quarter_sales q
    ON q.customer = f.customer AND q.product_group = f.product_group AND q.quarter = f.quarter
  GROUP BY f.quarter
)
SELECT CAST(q.quarter AS INTEGER) AS quarter, coalesce(per.pairs, 0) AS pairs,
       CAST(coalesce(per.lifetime_kg, 0) AS DECIMAL(28, 2)) AS lifetime_kg,
       CAST(coalesce(per.quarter_kg, 0) AS DECIMAL(28, 2)) AS quarter_kg
FROM (VALUES (1), (2), (3), (4)) q(quarter) LEFT JOIN per ON per.quarter = q.quarter
