-- Sales and returns, returns relabelled as sales, with the month key.
SELECT 'V-Venda' AS movement_type, year, month, invoice_date, business_unit, customer, salesperson, product,
       product_group, principal, segment, kg, usd, budget_kg, budget_usd, make_date(year, month, 1) AS month_start
FROM ledger
WHERE movement_type IN ('V-Venda', 'D-Devolução de venda')
