-- Per principal and quarter: cleaned opportunities created in January..September 2025 by current stage,
-- and the truncated share of won among closed ones.
WITH
-- include: clean_opportunities
per AS (
  SELECT principal, quarter(created_at) AS quarter, count(*) AS created,
         count(*) FILTER (WHERE stage = 'open') AS open, count(*) FILTER (WHERE stage = 'won') AS won,
         count(*) FILTER (WHERE stage = 'canceled') AS canceled,
         count(*) FILTER (WHERE stage = 'rejected') AS rejected
  FROM clean_opportunities
  WHERE principal IN (SELECT principal FROM principals)
    AND created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2025-10-01'
  GROUP BY ALL
)
SELECT principal, CAST(quarter AS INTEGER) AS quarter, created, open, won, canceled, rejected,
       CASE WHEN won + canceled + rejected > 0
            THEN CAST(trunc(CAST(won AS DOUBLE) / CAST(won + canceled + rejected AS DOUBLE) * 100) AS INTEGER) END
         AS win_rate
FROM per
