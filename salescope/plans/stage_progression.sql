-- Per principal and CRM status: projects that entered it, went further or sit there, and the mean days they stay.
WITH
-- include: clean_opportunities
-- include: status_lookup
priorities AS (SELECT DISTINCT status, priority FROM status_lookup WHERE priority IS NOT NULL),
steps AS (
  SELECT DISTINCT c.opportunity_id, c.status, c.entered_at, p.priority
  FROM status_changes c JOIN priorities p ON p.status = c.status
),
placed AS (
  SELECT *, row_number() OVER w AS place, lead(entered_at) OVER w AS next_at,
         row_number() OVER (PARTITION BY opportunity_id ORDER BY entered_at DESC, priority DESC) = 1 AS is_last
  FROM steps WINDOW w AS (PARTITION BY opportunity_id ORDER BY entered_at, priority)
),
firsts AS (SELECT opportunity_id, status, min(place) AS place FROM placed GROUP BY ALL),
advanced AS (
  SELECT DISTINCT f.opportunity_id, f.status
  FROM firsts f JOIN placed p ON p.opportunity_id = f.opportunity_id AND p.place > f.place
  JOIN priorities q ON q.status = f.status WHERE p.priority > q.priority
),
per AS (
  SELECT opportunity_id, status, priority, bool_or(is_last) AS here,
         count(next_at) AS waits, coalesce(sum(epoch_us(next_at) - epoch_us(entered_at)), 0) AS waited
  FROM placed GROUP BY ALL
)
SELECT o.principal, s.status, s.priority, count(*) AS entered, count(a.status) AS advanced,
       count(*) FILTER (WHERE s.here) AS here_now,
       CASE WHEN sum(s.waits) > 0 THEN CAST(sum(s.waited) AS DOUBLE) / sum(s.waits) / 86400000000 END AS mean_days
FROM clean_opportunities o
JOIN per s ON s.opportunity_id = o.opportunity_id
LEFT JOIN advanced a ON a.opportunity_id = s.opportunity_id AND a.status = s.status
WHERE o.principal IS NOT NULL
GROUP BY o.principal, s.status, s.priority
