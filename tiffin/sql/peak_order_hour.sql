-- The busiest non-NULL hour; earliest wins a tie.
SELECT order_hour, count(*) AS total_orders FROM fact WHERE order_hour IS NOT NULL
GROUP BY order_hour ORDER BY total_orders DESC, order_hour LIMIT 1
