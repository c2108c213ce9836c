-- Per BU group, open cleaned opportunities expected to close in 2025: top 10 by value and a total.
WITH
-- include: clean_opportunities
-- splice: _bu_groups
q AS (SELECT * FROM clean WHERE stage = 'open' AND year(expected_close_at) = 2025),
-- splice: _management_lines
