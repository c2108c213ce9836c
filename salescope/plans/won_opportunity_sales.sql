-- Per won cleaned opportunity with a close time: sales of its customer and product group (any principal)
-- in months on or after the close month.
WITH
-- include: clean_opportunities
-- splice: _sales
won AS (
  SELECT *, date_trunc('month', CAST(closed_at AS DATE)) AS close_month
  FROM clean_opportunities WHERE stage = 'won' AND closed_at IS NOT NULL
),
monthly AS (
  SELECT customer, product_group, month_start, sum(kg) AS kg, sum(usd) AS usd
  FROM sales WHERE customer IS NOT NULL AND product_group IS NOT NULL
  GROUP BY ALL
)
SELECT w.opportunity_id, w.project, w.final_customer, w.product_group, w.customer, w.closed_at,
       count(m.month_start) AS sale_months,
       CAST(coalesce(sum(m.kg), 0) AS DECIMAL(28, 2)) AS kg_after,
       CAST(coalesce(sum(m.usd), 0) AS DECIMAL(28, 2)) AS usd_after,
       count(m.month_start) > 0 AS has_sales
FROM won w LEFT JOIN monthly m
  ON m.customer = w.customer AND m.product_group = w.product_group AND m.month_start >= w.close_month
GROUP BY w.opportunity_id, w.project, w.final_customer, w.product_group, w.customer, w.closed_at
