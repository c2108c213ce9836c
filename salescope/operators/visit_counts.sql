-- Calls and visits per customer from January to the end month (September 2025).
SELECT customer,
       count(*) FILTER (WHERE folded = 'CALL') AS calls,
       count(*) FILTER (WHERE folded = 'VISITA') AS visits
FROM (
  SELECT customer, visited_at,
         replace(replace(replace(visit_type, 'ANÁLISE DE CLIENTE', 'CALL'), 'FEIRA', 'VISITA'), 'WORKSHOP', 'VISITA')
           AS folded
  FROM visits
)
WHERE customer IS NOT NULL AND visited_at >= TIMESTAMP '2025-01-01' AND visited_at < TIMESTAMP '2025-10-01'
GROUP BY customer
