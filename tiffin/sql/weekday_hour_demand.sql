SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, order_hour, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, count(DISTINCT order_date) AS days_seen
FROM fact WHERE order_placed_at IS NOT NULL GROUP BY ALL
