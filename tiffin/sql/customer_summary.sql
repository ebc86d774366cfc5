SELECT customer_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       min(order_placed_at) AS first_order_at, max(order_placed_at) AS last_order_at,
       count(DISTINCT restaurant_id) AS distinct_restaurants,
       count(*) FILTER (WHERE order_status = 'Delivered') AS delivered_orders
FROM fact GROUP BY customer_id
