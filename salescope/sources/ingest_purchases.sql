-- Every purchase line, all movement types.
SELECT line_id, purchased_at, movement_type, group_name, product_code, product_group, principal, kg,
       unit_price_usd, usd
FROM purchases
