-- Latest unit price per product group, as a CTE named latest_price.
latest_price AS (
  SELECT product_group, unit_price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY purchased_at DESC, line_id) AS pick
    FROM purchases WHERE product_group IS NOT NULL
  ) WHERE pick = 1
),
