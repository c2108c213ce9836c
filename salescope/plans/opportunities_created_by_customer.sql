-- Per BU group, opportunities created in September 2025 rolled up by customer: top 10 by value and a total.
WITH
-- include: clean_opportunities
-- splice: _bu_groups
q AS (SELECT * FROM clean WHERE created_at >= TIMESTAMP '2025-09-01' AND created_at < TIMESTAMP '2025-10-01' AND bu_group IS NOT NULL),
per AS (
  SELECT bu_group, customer,
    coalesce(array_to_string(list_sort(list_distinct(list(principal) FILTER (WHERE principal IS NOT NULL))), ', '), '') AS principals,
    coalesce(array_to_string(list_sort(list_distinct(list(product_group) FILTER (WHERE product_group IS NOT NULL))), ', '), '') AS product_groups,
    coalesce(array_to_string(list_sort(list_distinct(list(project) FILTER (WHERE project IS NOT NULL))), '/ '), '') AS projects,
    max(expected_close_at) AS expected_close_at, coalesce(sum(value_usd), 0) AS value_usd, coalesce(sum(kg), 0) AS kg
  FROM q WHERE customer IS NOT NULL
  GROUP BY bu_group, customer
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bu_group ORDER BY value_usd DESC, customer) AS INTEGER) AS rank
  FROM per
)
SELECT bu_group, rank, false AS is_total, customer, principals, product_groups, projects, expected_close_at,
       CAST(value_usd AS DECIMAL(28, 2)) AS value_usd, CAST(kg AS DECIMAL(28, 2)) AS kg, CAST(NULL AS BIGINT) AS n_rows
FROM ranked WHERE rank <= 10
UNION ALL
SELECT bu_group, NULL, true, NULL, NULL, NULL, NULL, NULL,
       CAST(coalesce(sum(value_usd) FILTER (WHERE customer IS NOT NULL), 0) AS DECIMAL(28, 2)),
       CAST(coalesce(sum(kg) FILTER (WHERE customer IS NOT NULL), 0) AS DECIMAL(28, 2)), count(*)
FROM q GROUP BY bu_group
