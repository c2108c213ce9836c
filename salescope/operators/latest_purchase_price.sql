-- Price and time of each product group's most recent purchase line; ties on time go to the lowest line id.
SELECT product_group, unit_price_usd, purchased_at, line_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY purchased_at DESC, line_id ASC) AS pick
  FROM purchases
  WHERE product_group IS NOT NULL
)
WHERE pick = 1
