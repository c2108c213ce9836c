-- Every customer's movement classes for January..September 2025, with the kg of the matching report.
WITH
-- splice: _sales
-- splice: _period_kg
span AS (
  SELECT customer,
         min(month_start) FILTER (WHERE year = 2025) AS first_in_y,
         max(month_start) FILTER (WHERE year < 2025) AS last_before_y,
         coalesce(sum(kg) FILTER (WHERE year = 2025), 0) AS kg_in_y,
         min(month_start) AS first_month,
         coalesce(sum(kg), 0) AS kg_all
  FROM sales
  WHERE principal IN (SELECT principal FROM principals) AND customer IS NOT NULL
    AND month_start <= DATE '2025-09-01'
  GROUP BY customer
)
SELECT customer, 'declining' AS class, CAST(delta AS DECIMAL(28, 2)) AS kg FROM period_kg
  WHERE kg_y1 > 0 AND kg_y0 > 0 AND delta < 0
UNION ALL SELECT customer, 'lost', CAST(delta AS DECIMAL(28, 2)) FROM period_kg WHERE kg_y1 > 0 AND kg_y0 = 0
UNION ALL SELECT customer, 'growing', CAST(delta AS DECIMAL(28, 2)) FROM period_kg
  WHERE kg_y1 > 0 AND kg_y0 > 0 AND delta > 0
UNION ALL SELECT customer, 'reactivated', CAST(kg_in_y AS DECIMAL(28, 2)) FROM span
  WHERE first_in_y >= DATE '2025-01-01' AND date_diff('day', last_before_y, first_in_y) > 365
UNION ALL SELECT customer, 'new', CAST(kg_all AS DECIMAL(28, 2)) FROM span WHERE first_month > DATE '2025-01-01'
