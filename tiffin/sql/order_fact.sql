-- Fact rows (natural ids instead of keys): staging rows with both ids.
SELECT order_id, restaurant_id, customer_id, order_placed_at, CAST(order_placed_at AS DATE) AS order_date,
       CAST(hour(order_placed_at) AS INTEGER) AS order_hour, order_status, delivery AS delivery_partner,
       distance AS distance_km, items_in_order, discount_construct, bill_subtotal, packaging_charges,
       restaurant_discount_promo, restaurant_discount_flat_offs_freebies_others, gold_discount, brand_pack_discount,
       total AS total_amount, rating, kpt_duration_minutes, rider_wait_time_minutes, order_ready_marked,
       customer_complaint_tag, source_file_name, load_date
FROM staging WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
