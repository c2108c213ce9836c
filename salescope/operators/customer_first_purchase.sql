-- First sale month and lifetime kg of every customer and product group pair.
SELECT customer, product_group, min(make_date(year, month, 1)) AS first_month,
       coalesce(CAST(sum(kg) AS DECIMAL(28, 2)), 0) AS lifetime_kg
FROM ledger
WHERE movement_type IN ('V-Venda', 'D-Devolução de venda') AND customer IS NOT NULL AND product_group IS NOT NULL
GROUP BY customer, product_group
