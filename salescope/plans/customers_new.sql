-- Customers whose first-ever sale month (up to September 2025) is after January 2025.
WITH
-- splice: _sales
firsts AS (
  SELECT customer, min(month_start) AS first_month, coalesce(sum(kg), 0) AS kg
  FROM sales
  WHERE principal IN (SELECT principal FROM principals) AND customer IS NOT NULL
    AND month_start <= DATE '2025-09-01'
  GROUP BY customer
),
qualifying AS (
  SELECT customer, kg, -kg AS ord FROM firsts WHERE first_month > DATE '2025-01-01'
),
-- splice: _customer_table
