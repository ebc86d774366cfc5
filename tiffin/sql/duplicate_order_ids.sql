SELECT order_id, count(*) AS duplicate_count FROM staging GROUP BY order_id HAVING count(*) > 1
