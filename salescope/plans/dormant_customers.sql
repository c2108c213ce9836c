-- Per BU group, customers with USD in 2024 and none in 2025 (whole years), top 10 by 2024 USD.
WITH
-- splice: _sales
-- splice: _visit_counts
grouped AS (
  SELECT *, CASE WHEN business_unit IN ('BEAUTY & HYGIENE', 'FOOD & FEED') THEN 'BH/FF'
                 WHEN business_unit IN ('INDUSTRIAL', 'CROP CARE') THEN 'IND/CC' END AS bu_group
  FROM sales
  WHERE customer IS NOT NULL AND year BETWEEN 2020 AND 2025
),
per AS (
  SELECT bu_group, customer,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2020), 0), 0) AS BIGINT) AS usd_y5,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2021), 0), 0) AS BIGINT) AS usd_y4,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2022), 0), 0) AS BIGINT) AS usd_y3,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2023), 0), 0) AS BIGINT) AS usd_y2,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2024), 0), 0) AS BIGINT) AS usd_y1,
         CAST(round_even(coalesce(sum(usd) FILTER (WHERE year = 2025), 0), 0) AS BIGINT) AS usd_y0
  FROM grouped
  WHERE bu_group IS NOT NULL
  GROUP BY bu_group, customer
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bu_group ORDER BY usd_y1 DESC, customer) AS INTEGER) AS rank
  FROM per
  WHERE usd_y0 <= 0 AND usd_y1 > 0
)
SELECT bu_group, rank, r.customer, usd_y5, usd_y4, usd_y3, usd_y2, usd_y1,
       coalesce(vc.calls, 0) AS calls, coalesce(vc.visits, 0) AS visits
FROM ranked r LEFT JOIN vc ON vc.customer = r.customer
WHERE rank <= 10
