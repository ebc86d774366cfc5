-- The nine pass-through text columns of every feed line, exactly as written.
SELECT feed_file_id, line_no, restaurant_id, restaurant_name, subzone, city, order_id, order_status, delivery,
       items_in_order, customer_id
FROM order_feed
