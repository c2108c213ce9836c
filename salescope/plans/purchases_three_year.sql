-- Purchased USD and kg in January..September of 2023..2025, rounded before the percentage changes.
WITH p AS (
  SELECT * FROM purchases
  WHERE principal IN (SELECT principal FROM principals)
    AND year(purchased_at) BETWEEN 2023 AND 2025 AND month(purchased_at) BETWEEN 1 AND 9
),
t AS (
  SELECT m.measure,
    CAST(round_even(coalesce(sum(CASE m.measure WHEN 'usd' THEN usd ELSE kg END) FILTER (WHERE year(purchased_at) = 2023), 0), 0) AS BIGINT) AS value_y2,
    CAST(round_even(coalesce(sum(CASE m.measure WHEN 'usd' THEN usd ELSE kg END) FILTER (WHERE year(purchased_at) = 2024), 0), 0) AS BIGINT) AS value_y1,
    CAST(round_even(coalesce(sum(CASE m.measure WHEN 'usd' THEN usd ELSE kg END) FILTER (WHERE year(purchased_at) = 2025), 0), 0) AS BIGINT) AS value_y0
  FROM (VALUES ('usd'), ('kg')) m(measure) LEFT JOIN p ON true
  GROUP BY m.measure
)
SELECT measure, value_y2, value_y1, value_y0,
  CASE WHEN value_y0 > 0 AND value_y1 > 0 AND value_y2 > 0
       THEN CAST(round_even((value_y0 / value_y1 - 1) * 100, 0) AS BIGINT) END AS pct_vs_y1,
  CASE WHEN value_y0 > 0 AND value_y1 > 0 AND value_y2 > 0
       THEN CAST(round_even((value_y0 / value_y2 - 1) * 100, 0) AS BIGINT) END AS pct_vs_y2,
  CAST(NULL AS BIGINT) AS pct_vs_budget
FROM t
