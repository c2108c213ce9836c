-- Ranked customer rows of a CTE named qualifying(customer, kg, ord) plus one total row that is always present.
ranked AS (
  SELECT customer, kg, CAST(row_number() OVER (ORDER BY ord, customer) AS INTEGER) AS rank FROM qualifying
),
_end AS (SELECT 1)
SELECT rank, false AS is_total, customer, CAST(kg AS DECIMAL(28, 2)) AS kg, CAST(NULL AS BIGINT) AS n_rows,
       CAST(NULL AS VARCHAR) AS products
FROM ranked WHERE rank <= 10
UNION ALL
SELECT NULL, true, NULL, CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)), count(*), NULL FROM qualifying
