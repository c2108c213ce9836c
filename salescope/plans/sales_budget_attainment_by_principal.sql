-- Per principal: January..September sales of 2025 and 2024, the 2025 budget, and percentage changes.
WITH per AS (
  SELECT principal,
    coalesce(sum(kg) FILTER (WHERE is_sale AND year = 2025), 0) AS kg_y0,
    coalesce(sum(kg) FILTER (WHERE is_sale AND year = 2024), 0) AS kg_y1,
    coalesce(sum(usd) FILTER (WHERE is_sale AND year = 2025), 0) AS usd_y0,
    coalesce(sum(usd) FILTER (WHERE is_sale AND year = 2024), 0) AS usd_y1,
    coalesce(sum(budget_kg) FILTER (WHERE NOT is_sale AND year = 2025), 0) AS budget_kg,
    coalesce(sum(budget_usd) FILTER (WHERE NOT is_sale AND year = 2025), 0) AS budget_usd
  FROM (SELECT *, movement_type IN ('V-Venda', 'D-Devolução de venda') AS is_sale FROM ledger)
  WHERE principal IS NOT NULL AND month BETWEEN 1 AND 9
    AND ((is_sale AND year IN (2024, 2025)) OR (movement_type = 'Meta' AND year = 2025))
  GROUP BY principal
)
SELECT principal, kg_y0, kg_y1, usd_y0, usd_y1, budget_kg, budget_usd,
  CASE WHEN kg_y1 > 0 THEN CAST(round_even((CAST(kg_y0 AS DOUBLE) / CAST(kg_y1 AS DOUBLE) - 1) * 100, 0) AS BIGINT) END
    AS pct_kg_vs_y1,
  CASE WHEN budget_kg > 0 THEN CAST(round_even((CAST(kg_y0 AS DOUBLE) / CAST(budget_kg AS DOUBLE) - 1) * 100, 0) AS BIGINT) END
    AS pct_kg_vs_budget,
  CASE WHEN usd_y1 > 0 THEN CAST(round_even((CAST(usd_y0 AS DOUBLE) / CAST(usd_y1 AS DOUBLE) - 1) * 100, 0) AS BIGINT) END
    AS pct_usd_vs_y1,
  CASE WHEN budget_usd > 0 THEN CAST(round_even((CAST(usd_y0 AS DOUBLE) / CAST(budget_usd AS DOUBLE) - 1) * 100, 0) AS BIGINT) END
    AS pct_usd_vs_budget
FROM per
