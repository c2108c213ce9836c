-- Count and truncated kg of non-canceled cleaned opportunities created in January..September of 2024 and 2025.
WITH
-- include: clean_opportunities
q AS (
  SELECT year(created_at) AS year, kg FROM clean_opportunities
  WHERE principal IN (SELECT principal FROM principals) AND status IS DISTINCT FROM 'Cancelado'
    AND year(created_at) IN (2024, 2025) AND month(created_at) BETWEEN 1 AND 9
)
SELECT CAST(y.year AS INTEGER) AS year, count(q.year) AS projects, CAST(trunc(coalesce(sum(q.kg), 0)) AS BIGINT) AS kg
FROM (VALUES (2024), (2025)) y(year) LEFT JOIN q ON q.year = y.year
GROUP BY y.year
