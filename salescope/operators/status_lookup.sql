-- Priority, stage and English label of every raw CRM line.
SELECT opportunity_id, status,
       CAST(CASE status WHEN 'Cancelado' THEN 0 WHEN 'Reprovado' THEN 1 WHEN 'Início de Projeto' THEN 2
         WHEN 'Teste não iniciado' THEN 3 WHEN 'Teste em laboratório/formulação' THEN 4
         WHEN 'Teste de estabilidade' THEN 5 WHEN 'Teste piloto' THEN 6 WHEN 'Teste no consumidor' THEN 7
         WHEN 'Negociação' THEN 8 WHEN 'Aprovado' THEN 9 WHEN 'Faturado' THEN 10 END AS INTEGER) AS priority,
       CASE WHEN status = 'Cancelado' THEN 'canceled' WHEN status = 'Reprovado' THEN 'rejected'
         WHEN status = 'Faturado' THEN 'won'
         WHEN status IN ('Início de Projeto', 'Teste não iniciado', 'Teste em laboratório/formulação',
           'Teste de estabilidade', 'Teste piloto', 'Teste no consumidor', 'Negociação', 'Aprovado') THEN 'open'
       END AS stage,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(status,
         'Aprovado', 'Approved'), 'Início de Projeto', 'First Steps'), 'Teste não iniciado', 'First Steps'),
         'Teste de estabilidade', 'Stability'), 'Teste em laboratório/formulação', 'Formulations Test'),
         'Teste no consumidor', 'Final Tests'), 'Teste piloto', 'Final Tests'), 'Negociação', 'Negociation'),
         'Faturado', 'Converted'), 'Cancelado', 'Canceled'), 'Reprovado', 'Reproved') AS status_label
FROM raw_opportunities
