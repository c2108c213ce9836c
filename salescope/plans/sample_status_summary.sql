-- Per BU group and sample status: open projects, raw sample lines, value and kg, plus a total row per group.
WITH
-- include: clean_opportunities
-- splice: _sample_sides
c AS (
  SELECT bu_group, sample_status, count(*) AS projects, coalesce(sum(value_usd), 0) AS value_usd,
         coalesce(sum(kg), 0) AS kg
  FROM clean_side WHERE bu_group IS NOT NULL AND sample_status IS NOT NULL
  GROUP BY bu_group, sample_status
),
r AS (
  SELECT bu_group, sample_status, count(*) AS samples FROM raw_side WHERE bu_group IS NOT NULL
  GROUP BY bu_group, sample_status
)
SELECT c.bu_group, c.sample_status, false AS is_total, c.projects, coalesce(r.samples, 0) AS samples,
       CAST(c.value_usd AS DECIMAL(28, 2)) AS value_usd, CAST(c.kg AS DECIMAL(28, 2)) AS kg
FROM c LEFT JOIN r ON r.bu_group = c.bu_group AND r.sample_status = c.sample_status
UNION ALL
SELECT g.bu_group, NULL, true,
       (SELECT count(*) FROM clean_side s WHERE s.bu_group = g.bu_group),
       (SELECT count(*) FROM raw_side s WHERE s.bu_group = g.bu_group),
       CAST((SELECT coalesce(sum(value_usd), 0) FROM clean_side s WHERE s.bu_group = g.bu_group) AS DECIMAL(28, 2)),
       CAST((SELECT coalesce(sum(kg), 0) FROM clean_side s WHERE s.bu_group = g.bu_group) AS DECIMAL(28, 2))
FROM groups g
