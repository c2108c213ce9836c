-- Contact log with account reviews folded into calls and fairs and workshops into visits.
SELECT customer, visited_at,
       replace(replace(replace(visit_type, 'ANÁLISE DE CLIENTE', 'CALL'), 'FEIRA', 'VISITA'), 'WORKSHOP', 'VISITA')
         AS visit_type
FROM visits
