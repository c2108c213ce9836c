-- Count and truncated share of canceled and rejected opportunities closed in January..September 2025.
WITH
-- include: clean_opportunities
q AS (
  SELECT * FROM clean_opportunities
  WHERE principal IN (SELECT principal FROM principals) AND status IN ('Cancelado', 'Reprovado')
    AND closed_at >= TIMESTAMP '2025-01-01' AND closed_at < TIMESTAMP '2025-10-01'
),
counts AS (
  SELECT l.status_label, count(q.status_label) AS n
  FROM (VALUES ('Canceled'), ('Reproved')) l(status_label) LEFT JOIN q ON q.status_label = l.status_label
  GROUP BY l.status_label
)
SELECT status_label, n,
       CAST(CASE WHEN sum(n) OVER () > 0 THEN trunc(CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100) ELSE 0 END
            AS INTEGER) AS share
FROM counts
