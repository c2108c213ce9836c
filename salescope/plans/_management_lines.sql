-- Top 10 lines per BU group of a CTE named q by value, then a total row per group with rows.
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bu_group ORDER BY value_usd DESC NULLS LAST, opportunity_id,
           project, final_customer NULLS FIRST, product_group) AS INTEGER) AS rank
  FROM q WHERE bu_group IS NOT NULL
),
_end AS (SELECT 1)
SELECT bu_group, rank, false AS is_total, principal, customer, product_group, project, expected_close_at,
       CAST(value_usd AS DECIMAL(28, 2)) AS value_usd, CAST(kg AS DECIMAL(28, 2)) AS kg,
       CAST(NULL AS BIGINT) AS n_rows, opportunity_id
FROM ranked WHERE rank <= 10
UNION ALL
SELECT bu_group, NULL, true, NULL, NULL, NULL, NULL, NULL, CAST(coalesce(sum(value_usd), 0) AS DECIMAL(28, 2)),
       CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)), count(*), NULL
FROM q WHERE bu_group IS NOT NULL GROUP BY bu_group
