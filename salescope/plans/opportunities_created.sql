-- Per BU group, cleaned opportunities of any status created in September 2025: top 10 by value and a total.
WITH
-- include: clean_opportunities
-- splice: _bu_groups
q AS (SELECT * FROM clean WHERE created_at >= TIMESTAMP '2025-09-01' AND created_at < TIMESTAMP '2025-10-01'),
-- splice: _management_lines
