-- Row counts after exclusions and after each cleaning rule.
WITH
-- splice: _opportunity_stages
_end AS (SELECT 1)
SELECT 0 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM raw_opportunities) AS n_rows
UNION ALL SELECT 1, 'exclusions', (SELECT count(*) FROM prep)
UNION ALL SELECT 2, 'rule1', (SELECT count(*) FROM r1)
UNION ALL SELECT 3, 'rule2', (SELECT count(*) FROM r2)
UNION ALL SELECT 4, 'rule3', (SELECT count(*) FROM r3)
UNION ALL SELECT 5, 'rule4', (SELECT count(*) FROM r4)
UNION ALL SELECT 6, 'rule5', (SELECT count(*) FROM r5)
UNION ALL SELECT 7, 'rule6', (SELECT count(*) FROM r6)
