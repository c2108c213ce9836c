-- Latest invoice date among sales and returns.
SELECT max(invoice_date) AS latest_invoice_date
FROM ledger
WHERE movement_type IN ('V-Venda', 'D-Devolução de venda')
