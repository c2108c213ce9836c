-- Lifetime sales per customer with display text: half-even rounding, '.' thousands, '$' ahead of the sign.
WITH totals AS (
  SELECT customer, CAST(sum(usd) AS DECIMAL(28, 2)) AS usd, CAST(sum(kg) AS DECIMAL(28, 2)) AS kg
  FROM ledger
  WHERE movement_type IN ('V-Venda', 'D-Devolução de venda') AND customer IS NOT NULL
  GROUP BY customer
)
SELECT customer, coalesce(usd, 0) AS usd, coalesce(kg, 0) AS kg,
       '$' || replace(format('{:,}', CAST(round_even(coalesce(usd, 0), 0) AS BIGINT)), ',', '.') AS usd_text,
       replace(format('{:,}', CAST(round_even(coalesce(kg, 0), 0) AS BIGINT)), ',', '.') AS kg_text
FROM totals
