-- Count and truncated share of each of the six open stage labels among cleaned opportunities.
WITH
-- include: clean_opportunities
labels AS (
  SELECT * FROM (VALUES ('Approved'), ('First Steps'), ('Stability'), ('Formulations Test'), ('Final Tests'),
                        ('Negociation')) v(status_label)
),
counts AS (
  SELECT l.status_label, count(c.status_label) AS n
  FROM labels l LEFT JOIN clean_opportunities c
    ON c.status_label = l.status_label AND c.principal IN (SELECT principal FROM principals)
  GROUP BY l.status_label
)
SELECT status_label, n,
       CAST(CASE WHEN sum(n) OVER () > 0 THEN trunc(CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100) ELSE 0 END
            AS INTEGER) AS share
FROM counts
