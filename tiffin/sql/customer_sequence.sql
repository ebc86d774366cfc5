SELECT customer_id, order_id, order_placed_at,
       row_number() OVER w AS order_seq,
       CAST(floor(date_diff('second', lag(order_placed_at) OVER w, order_placed_at) / 60) AS BIGINT) AS minutes_since_previous
FROM (SELECT DISTINCT customer_id, order_id, order_placed_at FROM fact WHERE order_placed_at IS NOT NULL)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_placed_at, order_id NULLS FIRST)
