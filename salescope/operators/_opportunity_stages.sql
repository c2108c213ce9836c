-- The cleaning cascade as CTEs: prep (exclusions and status), then the survivors of rules r1..r6.
prep AS (
  SELECT
    opportunity_id,
    CASE WHEN upper(project) IS NULL THEN 'SEM NOME'
         WHEN ends_with(upper(project), ' ') THEN left(upper(project), length(upper(project)) - 1)
         ELSE upper(project) END AS project,
    customer, final_customer, product_group, principal, business_unit, application, salesperson,
    CASE WHEN is_substitute = 'Sim' THEN true WHEN is_substitute = 'Não' THEN false END AS is_substitute,
    CASE WHEN is_consultant = 'Sim' THEN true WHEN is_consultant = 'Não' THEN false END AS is_consultant,
    status, status_reason, sample_status, kg, value_usd, created_at, expected_close_at, closed_at, sample_sent_at,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(status,
      'Aprovado', 'Approved'), 'Início de Projeto', 'First Steps'), 'Teste não iniciado', 'First Steps'),
      'Teste de estabilidade', 'Stability'), 'Teste em laboratório/formulação', 'Formulations Test'),
      'Teste no consumidor', 'Final Tests'), 'Teste piloto', 'Final Tests'), 'Negociação', 'Negociation'),
      'Faturado', 'Converted'), 'Cancelado', 'Canceled'), 'Reprovado', 'Reproved') AS status_label,
    CAST(CASE status WHEN 'Cancelado' THEN 0 WHEN 'Reprovado' THEN 1 WHEN 'Início de Projeto' THEN 2
      WHEN 'Teste não iniciado' THEN 3 WHEN 'Teste em laboratório/formulação' THEN 4
      WHEN 'Teste de estabilidade' THEN 5 WHEN 'Teste piloto' THEN 6 WHEN 'Teste no consumidor' THEN 7
      WHEN 'Negociação' THEN 8 WHEN 'Aprovado' THEN 9 WHEN 'Faturado' THEN 10 END AS INTEGER) AS priority,
    CASE WHEN status = 'Cancelado' THEN 'canceled' WHEN status = 'Reprovado' THEN 'rejected'
      WHEN status = 'Faturado' THEN 'won'
      WHEN status IN ('Início de Projeto', 'Teste não iniciado', 'Teste em laboratório/formulação',
        'Teste de estabilidade', 'Teste piloto', 'Teste no consumidor', 'Negociação', 'Aprovado') THEN 'open'
    END AS stage
  FROM raw_opportunities
  WHERE product_group IS NOT NULL
    AND NOT regexp_matches(product_group, '^[0-9]{2}[A-Z]? - ')
    AND is_substitute = 'Não'
    AND customer IS DISTINCT FROM 'Centro de Aplicações'
    AND salesperson IS DISTINCT FROM 'ANALISTA.TECNICO'
    AND is_consultant IS DISTINCT FROM 'Sim'
),
r1 AS (
  SELECT * EXCLUDE (n, nd) FROM (
    SELECT *, count(*) OVER k AS n, count(DISTINCT status) OVER k AS nd FROM prep
    WINDOW k AS (PARTITION BY project, final_customer, product_group)
  ) WHERE NOT coalesce(final_customer IS NOT NULL AND n > 1 AND nd > 1 AND status = 'Cancelado', false)
),
r2 AS (
  SELECT * EXCLUDE (n, nd) FROM (
    SELECT *, count(*) OVER k AS n, count(DISTINCT value_usd) OVER k AS nd FROM r1
    WINDOW k AS (PARTITION BY project, final_customer, product_group)
  ) WHERE NOT coalesce(final_customer IS NOT NULL AND n > 1 AND nd > 1 AND value_usd = 0, false)
),
r3 AS (
  SELECT * EXCLUDE (n, nd, top) FROM (
    SELECT *, count(*) OVER k AS n, count(DISTINCT priority) OVER k AS nd, max(priority) OVER k AS top FROM r2
    WINDOW k AS (PARTITION BY project, final_customer, product_group)
  ) WHERE NOT (final_customer IS NOT NULL AND n > 1 AND nd > 1) OR coalesce(priority = top, false)
),
r4a AS (
  SELECT *, count(*) OVER (PARTITION BY project, final_customer, product_group) AS n,
         max(value_usd) OVER (PARTITION BY project, final_customer, product_group) AS top
  FROM r3
),
r4b AS (
  SELECT *, count(DISTINCT CASE WHEN n > 1 THEN value_usd END)
              OVER (PARTITION BY final_customer, product_group) AS scope_nd
  FROM r4a
),
r4 AS (
  SELECT * EXCLUDE (n, top, scope_nd) FROM r4b
  WHERE NOT (final_customer IS NOT NULL AND n > 1 AND scope_nd > 1) OR coalesce(value_usd = top, false)
),
r5 AS (
  SELECT * EXCLUDE (n, nd, top) FROM (
    SELECT *, count(*) OVER k AS n, count(DISTINCT created_at) OVER k AS nd, max(created_at) OVER k AS top FROM r4
    WINDOW k AS (PARTITION BY project, final_customer, product_group)
  ) WHERE NOT (final_customer IS NOT NULL AND n > 1 AND nd > 1) OR coalesce(created_at = top, false)
),
r6 AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY project, final_customer, product_group
      ORDER BY opportunity_id, customer NULLS FIRST, principal NULLS FIRST, business_unit NULLS FIRST,
               application NULLS FIRST, salesperson NULLS FIRST, is_substitute NULLS FIRST,
               is_consultant NULLS FIRST, status NULLS FIRST, status_reason NULLS FIRST,
               sample_status NULLS FIRST, kg NULLS FIRST, value_usd NULLS FIRST, created_at NULLS FIRST,
               expected_close_at NULLS FIRST, closed_at NULLS FIRST, sample_sent_at NULLS FIRST) AS pick
    FROM r5
  ) WHERE pick = 1
),
