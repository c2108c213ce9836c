-- The cleaned opportunities of the whole raw table, in the stream's columns.
WITH
-- include: clean_opportunities
_end AS (SELECT 1)
SELECT opportunity_id, project, final_customer, product_group, status_label, value_usd, created_at
FROM clean_opportunities
