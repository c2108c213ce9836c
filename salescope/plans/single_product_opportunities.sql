-- Open opportunities for one product group in household and I&I applications, repriced; top 10 by kg and a total.
WITH
-- include: clean_opportunities
-- splice: _latest_price
q AS (
  SELECT * FROM clean_opportunities
  WHERE stage = 'open' AND product_group = 'VELTRIX 220'
    AND (contains(application, 'HOUSEHOLD') OR contains(application, 'I&I'))
),
-- splice: _repriced_table
_end AS (SELECT 1)
SELECT rank, false AS is_total, opportunity_id, customer, product_group, project, status_label,
       CAST(kg AS DECIMAL(28, 2)) AS kg, usd, expected_close_at, CAST(NULL AS BIGINT) AS n_rows
FROM ranked WHERE rank <= 10
UNION ALL SELECT NULL, true, NULL, NULL, NULL, NULL, NULL, kg, usd, NULL, n_rows FROM totals
