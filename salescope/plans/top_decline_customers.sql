-- The twenty customers with the smallest change of January..September USD, 2025 against 2024,
-- with five years of rounded USD and year-to-date contact counts.
WITH
-- splice: _sales
-- splice: _visit_counts
per AS (
  SELECT customer,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2021), 0), 0) AS BIGINT) AS usd_y4,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2022), 0), 0) AS BIGINT) AS usd_y3,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2023), 0), 0) AS BIGINT) AS usd_y2,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2024), 0), 0) AS BIGINT) AS usd_y1,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2025), 0), 0) AS BIGINT) AS usd_y0
  FROM sales
  WHERE customer IS NOT NULL AND year BETWEEN 2021 AND 2025 AND month BETWEEN 1 AND 9
  GROUP BY customer
),
ranked AS (
  SELECT *, usd_y0 - usd_y1 AS delta,
         CAST(row_number() OVER (ORDER BY usd_y0 - usd_y1 ASC, customer ASC) AS INTEGER) AS rank
  FROM per
)
SELECT rank, r.customer, usd_y4, usd_y3, usd_y2, usd_y1, usd_y0, delta,
       coalesce(vc.calls, 0) AS calls, coalesce(vc.visits, 0) AS visits
FROM ranked r LEFT JOIN vc ON vc.customer = r.customer
WHERE rank <= 20
