-- Distinct principals in binary order with their 1-based position.
SELECT CAST(row_number() OVER (ORDER BY principal) AS INTEGER) AS position, principal
FROM (SELECT DISTINCT principal FROM principals WHERE principal IS NOT NULL)
