-- Purchased kg and USD of all principals in January..September 2025, rounded; no purchase budget given.
WITH t AS (
  SELECT CAST(round_even(coalesce(sum(kg), 0), 0) AS BIGINT) AS kg,
         CAST(round_even(coalesce(sum(usd), 0), 0) AS BIGINT) AS usd
  FROM purchases
  WHERE principal IN (SELECT principal FROM principals)
    AND purchased_at >= TIMESTAMP '2025-01-01' AND purchased_at < TIMESTAMP '2025-10-01'
)
SELECT 'kg' AS measure, kg AS value_y0, CAST(NULL AS DECIMAL(28, 2)) AS budget FROM t
UNION ALL SELECT 'usd', usd, NULL FROM t
