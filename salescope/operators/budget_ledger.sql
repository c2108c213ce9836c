-- Budget target rows with the month key.
SELECT movement_type, year, month, invoice_date, business_unit, customer, salesperson, product, product_group,
       principal, segment, kg, usd, budget_kg, budget_usd, make_date(year, month, 1) AS month_start
FROM ledger
WHERE movement_type = 'Meta'
