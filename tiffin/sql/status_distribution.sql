SELECT order_status, count(*) AS order_count FROM staging GROUP BY order_status
