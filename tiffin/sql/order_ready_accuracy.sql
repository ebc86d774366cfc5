SELECT restaurant_id, count(order_ready_marked) AS marked_orders,
       count(*) FILTER (WHERE order_ready_marked = 'Missed') AS missed_orders,
       CAST(CAST((20000 * count(*) FILTER (WHERE order_ready_marked = 'Missed') + count(order_ready_marked)) // nullif(2 * count(order_ready_marked), 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS missed_pct
FROM fact GROUP BY restaurant_id
