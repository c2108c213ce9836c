-- Per customer, kg over January..September of 2024 (kg_y1) and 2025 (kg_y0), as a CTE named period_kg.
period_kg AS (
  SELECT customer,
         coalesce(sum(kg) FILTER (WHERE year = 2024), 0) AS kg_y1,
         coalesce(sum(kg) FILTER (WHERE year = 2025), 0) AS kg_y0,
         coalesce(sum(kg) FILTER (WHERE year = 2025), 0) - coalesce(sum(kg) FILTER (WHERE year = 2024), 0) AS delta
  FROM sales
  WHERE principal IN (SELECT principal FROM principals) AND customer IS NOT NULL
    AND year IN (2024, 2025) AND month BETWEEN 1 AND 9
  GROUP BY customer
),
