-- Principal display aliases: upper case, then each from/to replacement in rule order.
WITH RECURSIVE rules AS (
  SELECT row_number() OVER (ORDER BY position) AS step, from_text, to_text FROM principal_aliases
),
applied AS (
  SELECT principal, upper(principal) AS alias, 0 AS step FROM principals
  UNION ALL
  SELECT a.principal, replace(a.alias, r.from_text, r.to_text), a.step + 1
  FROM applied a JOIN rules r ON r.step = a.step + 1
)
SELECT principal, alias
FROM applied
WHERE step = (SELECT count(*) FROM rules)
