-- Stays of more than 120 days in an open status, as of the default reporting time.
WITH steps AS (
  SELECT DISTINCT opportunity_id, status, entered_at,
         list_position(['Cancelado', 'Reprovado', 'Início de Projeto', 'Teste não iniciado',
                        'Teste em laboratório/formulação', 'Teste de estabilidade', 'Teste piloto',
                        'Teste no consumidor', 'Negociação', 'Aprovado', 'Faturado'], status) AS place
  FROM status_changes
  WHERE entered_at <= TIMESTAMP '2025-10-01'
), known AS (
  SELECT *, lag(place) OVER (PARTITION BY opportunity_id ORDER BY entered_at, place) AS before
  FROM steps WHERE place IS NOT NULL
), stays AS (
  SELECT *, lead(entered_at) OVER (PARTITION BY opportunity_id ORDER BY entered_at, place) AS moved_at
  FROM known WHERE place IS DISTINCT FROM before
)
SELECT opportunity_id, status, entered_at, entered_at + INTERVAL 120 DAY AS alert_at, moved_at
FROM stays
WHERE place BETWEEN 3 AND 10 AND coalesce(moved_at, TIMESTAMP '2025-10-01') > entered_at + INTERVAL 120 DAY
