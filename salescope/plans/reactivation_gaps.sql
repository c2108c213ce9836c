-- Per principal: customers with sales before 2025 and in January..September 2025, by whole months from their
-- last month before 2025 to their first month in 2025, with their 2025 kg; every bucket listed.
WITH
-- splice: _sales
per AS (
  SELECT principal, customer,
         min(month_start) FILTER (WHERE year = 2025) AS first_in_y,
         max(month_start) FILTER (WHERE year < 2025) AS last_before_y,
         coalesce(sum(kg) FILTER (WHERE year = 2025), 0) AS kg
  FROM sales
  WHERE principal IN (SELECT principal FROM principals) AND customer IS NOT NULL AND month_start <= DATE '2025-09-01'
  GROUP BY principal, customer
),
back AS (
  SELECT principal, kg, date_diff('month', last_before_y, first_in_y) AS gap
  FROM per WHERE first_in_y IS NOT NULL AND last_before_y IS NOT NULL
),
buckets AS (
  SELECT * FROM (VALUES ('1-3', 1, 1, 3), ('4-6', 2, 4, 6), ('7-12', 3, 7, 12), ('13-24', 4, 13, 24),
                        ('25+', 5, 25, NULL)) b(gap_bucket, bucket_order, lo, hi)
)
SELECT p.principal, b.gap_bucket, CAST(b.bucket_order AS INTEGER) AS bucket_order,
       count(r.gap) AS customers, CAST(coalesce(sum(r.kg), 0) AS DECIMAL(28, 2)) AS kg
FROM (SELECT DISTINCT principal FROM back) p
JOIN buckets b ON true
LEFT JOIN back r ON r.principal = p.principal AND r.gap >= b.lo AND (b.hi IS NULL OR r.gap <= b.hi)
GROUP BY p.principal, b.gap_bucket, b.bucket_order
