-- Sales, cost at the last purchase up to the invoice day, and margin per principal, product group and month.
WITH
-- splice: _sales
bought AS (
  SELECT product_group, CAST(purchased_at AS DATE) AS day,
         arg_max(struct_pack(price := unit_price_usd), struct_pack(at := purchased_at, line := -line_id)) AS last
  FROM purchases WHERE product_group IS NOT NULL GROUP BY ALL
),
priced AS (
  SELECT s.principal, s.product_group, s.month_start, s.kg, s.usd, b.last.price AS price
  FROM sales s ASOF LEFT JOIN bought b ON b.product_group = s.product_group AND b.day <= s.invoice_date
  WHERE s.principal IS NOT NULL AND s.product_group IS NOT NULL
),
per AS (
  SELECT principal, product_group, month_start,
         CAST(coalesce(sum(kg), 0) AS DECIMAL(28, 2)) AS kg, CAST(coalesce(sum(usd), 0) AS DECIMAL(28, 2)) AS usd,
         CAST(coalesce(sum(usd) FILTER (WHERE price IS NOT NULL), 0) AS DECIMAL(28, 2)) AS costed_usd,
         CAST(coalesce(sum(CAST(kg * price AS DECIMAL(38, 6))), 0) AS DECIMAL(38, 6)) AS cost_usd,
         count(*) FILTER (WHERE price IS NULL) AS uncosted_lines
  FROM priced GROUP BY ALL
)
SELECT principal, product_group, month_start, kg, usd, costed_usd, cost_usd,
       CASE WHEN costed_usd > 0
            THEN CAST(costed_usd - cost_usd AS DOUBLE) / CAST(costed_usd AS DOUBLE) * 100 END AS margin_pct,
       uncosted_lines
FROM per
