-- Customers whose positive January..September kg fell from 2024 to 2025; ten largest losses and a total.
WITH
-- splice: _sales
-- splice: _period_kg
qualifying AS (
  SELECT customer, delta AS kg, delta AS ord FROM period_kg WHERE kg_y1 > 0 AND kg_y0 > 0 AND delta < 0
),
-- splice: _customer_table
