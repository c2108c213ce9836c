-- Open opportunities for the watched product group in household and I&I applications, repriced, every row by kg.
WITH
-- include: clean_opportunities
-- splice: _latest_price
q AS (
  SELECT * FROM clean_opportunities
  WHERE stage = 'open' AND product_group IN ('VELTRIX 220')
    AND (contains(application, 'I&I') OR contains(application, 'HOUSEHOLD'))
),
-- splice: _repriced_table
_end AS (SELECT 1)
SELECT rank, false AS is_total, opportunity_id, product_group, project, CAST(kg AS DECIMAL(28, 2)) AS kg, usd,
       expected_close_at, CAST(NULL AS BIGINT) AS n_rows
FROM ranked
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)),
       CAST(coalesce(sum(usd), 0) AS DECIMAL(38, 6)), NULL, count(*)
FROM priced
