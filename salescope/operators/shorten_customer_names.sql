-- Customer display names: upper case, then each noise text deleted in rule order.
WITH RECURSIVE rules AS (
  SELECT row_number() OVER (ORDER BY position) AS step, text FROM name_noise
),
names AS (SELECT DISTINCT customer FROM ledger WHERE customer IS NOT NULL),
applied AS (
  SELECT customer, upper(customer) AS short_name, 0 AS step FROM names
  UNION ALL
  SELECT a.customer, replace(a.short_name, r.text, ''), a.step + 1
  FROM applied a JOIN rules r ON r.step = a.step + 1
)
SELECT customer, short_name
FROM applied
WHERE step = (SELECT count(*) FROM rules)
