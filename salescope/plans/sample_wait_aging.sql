-- Per BU group, projects awaiting sample stock by whole days since creation (as of 2025-10-01), five right-closed
-- buckets and a total row with the mean raw-line wait.
WITH
-- include: clean_opportunities
-- splice: _sample_sides
buckets AS (
  SELECT * FROM (VALUES ('0-30', 1, 0, 30), ('30-60', 2, 30, 60), ('60-90', 3, 60, 90), ('90-120', 4, 90, 120),
                        ('120+', 5, 120, NULL)) b(bucket, bucket_order, lo, hi)
),
c AS (
  SELECT bu_group, value_usd, kg,
         floor((epoch(TIMESTAMP '2025-10-01 00:00:00') - epoch(created_at)) / 86400) AS age
  FROM clean_side WHERE bu_group IS NOT NULL AND sample_status = '02 - Aguardando estoque'
),
r AS (
  SELECT bu_group, floor((epoch(TIMESTAMP '2025-10-01 00:00:00') - epoch(created_at)) / 86400) AS age
  FROM raw_side WHERE bu_group IS NOT NULL AND sample_status = '02 - Aguardando estoque'
)
SELECT g.bu_group, b.bucket, CAST(b.bucket_order AS INTEGER) AS bucket_order, false AS is_total,
       (SELECT count(*) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo AND (b.hi IS NULL OR c.age <= b.hi)) AS projects,
       (SELECT count(*) FROM r WHERE r.bu_group = g.bu_group AND r.age > b.lo AND (b.hi IS NULL OR r.age <= b.hi)) AS samples,
       CAST((SELECT coalesce(sum(value_usd), 0) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo
             AND (b.hi IS NULL OR c.age <= b.hi)) AS DECIMAL(28, 2)) AS value_usd,
       CAST((SELECT coalesce(sum(kg), 0) FROM c WHERE c.bu_group = g.bu_group AND c.age > b.lo
             AND (b.hi IS NULL OR c.age <= b.hi)) AS DECIMAL(28, 2)) AS kg,
       CAST(NULL AS BIGINT) AS mean_wait_days
FROM groups g, buckets b
UNION ALL
SELECT g.bu_group, NULL, NULL, true,
       (SELECT count(*) FROM c WHERE c.bu_group = g.bu_group),
       (SELECT count(*) FROM r WHERE r.bu_group = g.bu_group),
       CAST((SELECT coalesce(sum(value_usd), 0) FROM c WHERE c.bu_group = g.bu_group) AS DECIMAL(28, 2)),
       CAST((SELECT coalesce(sum(kg), 0) FROM c WHERE c.bu_group = g.bu_group) AS DECIMAL(28, 2)),
       (SELECT CAST(round_even(avg(age), 0) AS BIGINT) FROM r WHERE r.bu_group = g.bu_group)
FROM groups g
