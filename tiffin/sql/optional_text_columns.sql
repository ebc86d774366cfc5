-- The six optional text columns of every feed line, exactly '' turned into NULL.
SELECT feed_file_id, line_no, nullif(instructions, '') AS instructions, nullif(discount_construct, '') AS discount_construct,
       nullif(review, '') AS review, nullif(cancellation_rejection_reason, '') AS cancellation_rejection_reason,
       nullif(order_ready_marked, '') AS order_ready_marked, nullif(customer_complaint_tag, '') AS customer_complaint_tag
FROM order_feed
