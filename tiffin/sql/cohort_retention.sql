WITH cw AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS wk FROM fact WHERE order_placed_at IS NOT NULL),
     firsts AS (SELECT customer_id, min(wk) AS cohort_week FROM cw GROUP BY customer_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT f.cohort_week, CAST((cw.wk - f.cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_customers, s.cohort_size
FROM cw JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_week)
GROUP BY f.cohort_week, weeks_since, s.cohort_size
