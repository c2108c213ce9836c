-- Rejected cleaned opportunities closed in January..September 2025 with reasons, repriced; top 10 by kg and a total.
WITH
-- include: clean_opportunities
-- splice: _latest_price
q AS (
  SELECT * FROM clean_opportunities
  WHERE principal IN (SELECT principal FROM principals) AND status = 'Reprovado'
    AND closed_at >= TIMESTAMP '2025-01-01' AND closed_at < TIMESTAMP '2025-10-01'
),
-- splice: _repriced_table
_end AS (SELECT 1)
SELECT rank, false AS is_total, opportunity_id, customer, product_group, CAST(kg AS DECIMAL(28, 2)) AS kg, usd,
       status_reason, CAST(NULL AS BIGINT) AS n_rows
FROM ranked WHERE rank <= 10
UNION ALL SELECT NULL, true, NULL, NULL, NULL, kg, usd, NULL, n_rows FROM totals
