-- Sold kg and USD in January..September of 2023..2025 and the 2025 budget, with six percentage changes
-- under one guard on kg.
WITH l AS (
  SELECT *, movement_type IN ('V-Venda', 'D-Devolução de venda') AS is_sale FROM ledger
  WHERE principal IN (SELECT principal FROM principals) AND month BETWEEN 1 AND 9 AND year BETWEEN 2023 AND 2025
),
t AS (
  SELECT m.measure,
    CAST(coalesce(sum(CASE m.measure WHEN 'kg' THEN kg ELSE usd END) FILTER (WHERE is_sale AND year = 2023), 0) AS DECIMAL(28, 2)) AS value_y2,
    CAST(coalesce(sum(CASE m.measure WHEN 'kg' THEN kg ELSE usd END) FILTER (WHERE is_sale AND year = 2024), 0) AS DECIMAL(28, 2)) AS value_y1,
    CAST(coalesce(sum(CASE m.measure WHEN 'kg' THEN kg ELSE usd END) FILTER (WHERE is_sale AND year = 2025), 0) AS DECIMAL(28, 2)) AS value_y0,
    CAST(coalesce(sum(CASE m.measure WHEN 'kg' THEN budget_kg ELSE budget_usd END)
      FILTER (WHERE movement_type = 'Meta' AND year = 2025), 0) AS DECIMAL(28, 2)) AS budget
  FROM (VALUES ('kg'), ('usd')) m(measure) LEFT JOIN l ON true
  GROUP BY m.measure
),
g AS (SELECT value_y0 > 0 AND value_y1 > 0 AND value_y2 > 0 AND budget > 0 AS ok FROM t WHERE measure = 'kg')
SELECT measure, value_y2, value_y1, value_y0, budget,
  CASE WHEN g.ok AND value_y1 <> 0 THEN CAST(round_even((CAST(value_y0 AS DOUBLE) / CAST(value_y1 AS DOUBLE) - 1) * 100, 0) AS BIGINT) END AS pct_vs_y1,
  CASE WHEN g.ok AND value_y2 <> 0 THEN CAST(round_even((CAST(value_y0 AS DOUBLE) / CAST(value_y2 AS DOUBLE) - 1) * 100, 0) AS BIGINT) END AS pct_vs_y2,
  CASE WHEN g.ok AND budget <> 0 THEN CAST(round_even((CAST(value_y0 AS DOUBLE) / CAST(budget AS DOUBLE) - 1) * 100, 0) AS BIGINT) END AS pct_vs_budget
FROM t, g
