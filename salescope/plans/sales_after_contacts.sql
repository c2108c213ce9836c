-- Per contact type and year: contacts, how many a sale follows within 90 days, and the sales credited to them.
WITH contacts AS (
  SELECT customer, visited_at, CAST(visited_at AS DATE) AS day,
         replace(replace(replace(visit_type, 'ANÁLISE DE CLIENTE', 'CALL'), 'FEIRA', 'VISITA'), 'WORKSHOP', 'VISITA') AS visit_type
  FROM visits WHERE customer IS NOT NULL AND visit_type IS NOT NULL
),
sold AS (
  SELECT row_number() OVER () AS id, customer, invoice_date, kg, usd
  FROM ledger WHERE movement_type = 'V-Venda' AND customer IS NOT NULL AND invoice_date IS NOT NULL
),
days AS (SELECT DISTINCT customer, invoice_date FROM sold),
waits AS (
  SELECT c.customer, c.day, min(d.invoice_date - c.day) AS wait
  FROM (SELECT DISTINCT customer, day FROM contacts) c
  JOIN days d ON d.customer = c.customer AND d.invoice_date - c.day BETWEEN 1 AND 90
  GROUP BY ALL
),
per AS (
  SELECT visit_type, year(visited_at) AS year, count(*) AS contacts, count(w.wait) AS followed, avg(w.wait) AS mean_days
  FROM contacts c LEFT JOIN waits w ON w.customer = c.customer AND w.day = c.day GROUP BY ALL
),
credits AS (
  SELECT d.customer, d.invoice_date, c.visit_type, year(c.visited_at) AS year
  FROM days d JOIN contacts c ON c.customer = d.customer AND d.invoice_date - c.day BETWEEN 1 AND 90
  QUALIFY row_number() OVER (PARTITION BY d.customer, d.invoice_date ORDER BY c.visited_at DESC, c.visit_type) = 1
),
credited AS (
  SELECT visit_type, year, sum(kg) AS kg, sum(usd) AS usd FROM credits JOIN sold USING (customer, invoice_date) GROUP BY ALL
)
SELECT visit_type, CAST(year AS INTEGER) AS year, contacts, followed, mean_days,
       CAST(coalesce(kg, 0) AS DECIMAL(28, 2)) AS credited_kg, CAST(coalesce(usd, 0) AS DECIMAL(28, 2)) AS credited_usd
FROM per LEFT JOIN credited USING (visit_type, year)
