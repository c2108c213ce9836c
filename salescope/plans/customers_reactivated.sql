-- Customers whose first 2025 month (up to September) is more than 365 days after their last month before 2025.
WITH
-- splice: _sales
span AS (
  SELECT customer,
         min(month_start) FILTER (WHERE year = 2025) AS first_in_y,
         max(month_start) FILTER (WHERE year < 2025) AS last_before_y,
         coalesce(sum(kg) FILTER (WHERE year = 2025), 0) AS kg
  FROM sales
  WHERE principal IN (SELECT principal FROM principals) AND customer IS NOT NULL
    AND month_start <= DATE '2025-09-01'
  GROUP BY customer
),
qualifying AS (
  SELECT customer, kg, -kg AS ord FROM span
  WHERE first_in_y >= DATE '2025-01-01' AND date_diff('day', last_before_y, first_in_y) > 365
),
-- splice: _customer_table
