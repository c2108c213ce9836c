-- Names without an exactly equal partner in the table they join to, with the partner that differs only in
-- accents, case or spaces.
WITH checked AS (
  SELECT 'raw_opportunities.product_group' AS source, product_group AS name FROM raw_opportunities
  UNION ALL SELECT 'raw_opportunities.customer', customer FROM raw_opportunities
  UNION ALL SELECT 'visits.customer', customer FROM visits
  UNION ALL SELECT 'ledger.principal', principal FROM ledger
  UNION ALL SELECT 'raw_opportunities.principal', principal FROM raw_opportunities
  UNION ALL SELECT 'purchases.principal', principal FROM purchases
),
sold AS (SELECT customer FROM ledger WHERE movement_type IN ('V-Venda', 'D-Devolução de venda')),
known AS (
  SELECT DISTINCT source, name FROM (
    SELECT 'raw_opportunities.product_group' AS source, product_group AS name FROM purchases
    UNION ALL SELECT 'raw_opportunities.customer', customer FROM sold
    UNION ALL SELECT 'visits.customer', customer FROM sold
    UNION ALL SELECT 'ledger.principal', principal FROM principals
    UNION ALL SELECT 'raw_opportunities.principal', principal FROM principals
    UNION ALL SELECT 'purchases.principal', principal FROM principals
  ) WHERE name IS NOT NULL
),
folded AS (SELECT *, trim(regexp_replace(upper(strip_accents(name)), '\s+', ' ', 'g')) AS plain FROM known),
missing AS (
  SELECT source, name, count(*) AS n_rows FROM checked c
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.source = c.source AND k.name = c.name)
  GROUP BY ALL
)
SELECT m.source, m.name, m.n_rows, min(f.name) AS suggestion
FROM missing m LEFT JOIN folded f
  ON f.source = m.source AND f.plain = trim(regexp_replace(upper(strip_accents(m.name)), '\s+', ' ', 'g'))
GROUP BY m.source, m.name, m.n_rows
