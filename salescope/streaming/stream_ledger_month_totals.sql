-- Sales kg, USD and line count per principal and month over the whole ledger.
SELECT principal, make_date(year, month, 1) AS month_start,
       CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)) AS kg, CAST(coalesce(sum(usd), 0) AS DECIMAL(28, 2)) AS usd,
       count(*) AS lines
FROM ledger
WHERE movement_type IN ('V-Venda', 'D-Devolução de venda') AND principal IS NOT NULL
GROUP BY principal, make_date(year, month, 1)
