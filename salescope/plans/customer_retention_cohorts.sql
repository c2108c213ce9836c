-- Per quarter of first sale and each quarter since: customers still buying, and how much.
WITH
-- splice: _sales
active AS (
  SELECT customer, CAST(date_trunc('quarter', month_start) AS DATE) AS quarter_start, sum(kg) AS kg, sum(usd) AS usd
  FROM sales WHERE customer IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT customer, min(quarter_start) AS cohort_start FROM active GROUP BY customer),
cohorts AS (SELECT cohort_start, count(*) AS customers FROM firsts GROUP BY cohort_start),
quarters AS (
  SELECT CAST(unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH)) AS DATE) AS quarter_start
  FROM active
)
SELECT c.cohort_start, CAST(date_diff('quarter', c.cohort_start, q.quarter_start) AS INTEGER) AS quarters_since,
       q.quarter_start, c.customers, count(a.customer) AS active,
       CAST(coalesce(sum(a.kg), 0) AS DECIMAL(28, 2)) AS kg, CAST(coalesce(sum(a.usd), 0) AS DECIMAL(28, 2)) AS usd,
       count(a.customer) / c.customers AS retention
FROM cohorts c
JOIN quarters q ON q.quarter_start >= c.cohort_start
JOIN firsts f ON f.cohort_start = c.cohort_start
LEFT JOIN active a ON a.customer = f.customer AND a.quarter_start = q.quarter_start
GROUP BY c.cohort_start, q.quarter_start, c.customers
