-- Per BU group, projects whose sample was sent, by whole days since the sample invoice (as of 2025-10-01), six
-- right-closed buckets and a total row.
WITH
-- include: clean_opportunities
-- splice: _sample_sides
buckets AS (
  SELECT * FROM (VALUES ('0-60', 1, 0, 60), ('60-120', 2, 60, 120), ('120-180', 3, 120, 180),
                        ('180-240', 4, 180, 240), ('240-360', 5, 240, 360), ('360+', 6, 360, NULL))
         b(bucket, bucket_order, lo, hi)
),
sent AS (SELECT * FROM (VALUES ('05 - Amostra Enviada'), ('06 - Amostra c/ código de rastreio')) s(sample_status)),
c AS (
  SELECT bu_group, value_usd, kg,
         floor((epoch(TIMESTAMP '2025-10-01 00:00:00') - epoch(sample_sent_at)) / 86400) AS age
  FROM clean_side WHERE bu_group IS NOT NULL AND sample_status IN (SELECT sample_status FROM sent)
),
r AS (
  SELECT bu_group, floor((epoch(TIMESTAMP '2025-10-01 00:00:00') - epoch(sample_sent_at)) / 86400) AS age
  FROM raw_side WHERE bu_group IS NOT NULL AND sample_status IN (SELECT sample_status FROM sent)
)
SELECT g.bu_group, b.bucket, CAST(b.bucket_order AS INTEGER) AS bucket_order, false AS is_total,
       (SELECT count(*) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo AND (b.hi IS NULL OR c.age <= b.hi)) AS projects,
       (SELECT count(*) FROM r WHERE r.bu_group = g.bu_group AND r.age > b.lo AND (b.hi IS NULL OR r.age <= b.hi)) AS samples,
       CAST((SELECT coalesce(sum(value_usd), 0) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo
             AND (b.hi IS NULL OR c.age <= b.hi)) AS DECIMAL(28, 2)) AS value_usd,
       CAST((SELECT coalesce(sum(kg), 0) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo
             AND (b.hi IS NULL OR c.age <= b.hi)) AS DECIMAL(28, 2)) AS kg
FROM groups g, buckets b
UNION ALL
SELECT g.bu_group, NULL, NULL, true,
       (SELECT count(*) FROM c WHERE c.bu_group = g.bu_group),
       (SELECT count(*) FROM r WHERE r.bu_group = g.bu_group),
       CAST((SELECT coalesce(sum(value_usd), 0) FROM c WHERE c.bu_group = g.bu_group) AS DECIMAL(28, 2)),
       CAST((SELECT coalesce(sum(kg), 0) FROM c WHERE c.bu_group = g.bu_group) AS DECIMAL(28, 2))
FROM groups g
