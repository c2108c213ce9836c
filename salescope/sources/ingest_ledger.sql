-- Valid ledger rows with their month key; rows with a NULL movement type or an invalid year or month are left out.
SELECT movement_type, year, month, invoice_date, business_unit, customer, salesperson, product, product_group,
       principal, segment, kg, usd, budget_kg, budget_usd, make_date(year, month, 1) AS month_start
FROM ledger
WHERE movement_type IS NOT NULL AND year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12
