-- Groups of two or more identical lines within one feed file.
SELECT feed_file_id, min(line_no) AS first_line_no, count(*) AS copies
FROM order_feed GROUP BY feed_file_id, restaurant_id, restaurant_name, subzone, city, order_id, order_placed_at, order_status, delivery, distance, items_in_order, instructions, discount_construct, bill_subtotal, packaging_charges, restaurant_discount_promo, restaurant_discount_flat_offs_freebies_others, gold_discount, brand_pack_discount, total, rating, review, cancellation_rejection_reason, restaurant_compensation_cancellation, restaurant_penalty_rejection, kpt_duration_minutes, rider_wait_time_minutes, order_ready_marked, customer_complaint_tag, customer_id HAVING count(*) >= 2
