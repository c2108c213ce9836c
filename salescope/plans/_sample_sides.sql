-- The two sides of the sample reports, with BU groups: cleaned open projects (clean_side) and raw lines in an
-- open status (raw_side), both created up to the cutoff 2025-10-01 00:00 inclusive.
clean_side AS (
  SELECT *, CASE WHEN business_unit IN ('BEAUTY & HYGIENE', 'FOOD & FEED') THEN 'BH/FF'
                 WHEN business_unit IN ('INDUSTRIAL', 'CROP CARE') THEN 'IND/CC' END AS bu_group
  FROM clean_opportunities
  WHERE stage = 'open' AND created_at <= TIMESTAMP '2025-10-01 00:00:00'
),
raw_side AS (
  SELECT *, CASE WHEN business_unit IN ('BEAUTY & HYGIENE', 'FOOD & FEED') THEN 'BH/FF'
                 WHEN business_unit IN ('INDUSTRIAL', 'CROP CARE') THEN 'IND/CC' END AS bu_group
  FROM raw_opportunities
  WHERE status IN ('Início de Projeto', 'Teste não iniciado', 'Teste em laboratório/formulação',
                   'Teste de estabilidade', 'Teste piloto', 'Teste no consumidor', 'Negociação', 'Aprovado')
    AND created_at <= TIMESTAMP '2025-10-01 00:00:00'
),
groups AS (SELECT * FROM (VALUES ('BH/FF'), ('IND/CC')) g(bu_group)),
