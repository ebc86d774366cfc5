-- Orders and revenue per event date and hour of the fact rows.
SELECT order_date, order_hour, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact GROUP BY order_date, order_hour
