SELECT order_date,
       count(*) FILTER (WHERE order_status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE order_status = 'Rejected') AS rejected,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE order_status NOT IN ('Delivered', 'Rejected', 'Cancelled')) AS other_status,
       count(*) FILTER (WHERE order_status IS NULL) AS null_status
FROM fact GROUP BY order_date
