-- The staging table after loading every landed date over the legacy rows.
WITH landed AS (
    SELECT feed_file_id, path, header,
           CAST(regexp_extract(path, 'load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS load_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, feed_file_id DESC) AS rk
        FROM feed_files WHERE len(header) > 0
    ) WHERE rk = 1
),
required AS (
    SELECT ['Restaurant ID', 'Restaurant name', 'Subzone', 'City', 'Order ID', 'Order Placed At', 'Order Status',
            'Delivery', 'Distance', 'Items in order', 'Instructions', 'Discount construct', 'Bill subtotal',
            'Packaging charges', 'Restaurant discount (Promo)', 'Restaurant discount (Flat offs, Freebies & others)',
            'Gold discount', 'Brand pack discount', 'Total', 'Rating', 'Review', 'Cancellation / Rejection reason',
            'Restaurant compensation (Cancellation)', 'Restaurant penalty (Rejection)', 'KPT duration (minutes)',
            'Rider wait time (minutes)', 'Order Ready Marked', 'Customer complaint tag', 'Customer ID'] AS req
),
stripped AS (
    SELECT o.*, l.path, l.load_date,
        regexp_replace(bill_subtotal, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_bill_subtotal,
        regexp_replace(packaging_charges, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_packaging_charges,
        regexp_replace(restaurant_discount_promo, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_restaurant_discount_promo,
        regexp_replace(restaurant_discount_flat_offs_freebies_others, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_restaurant_discount_flat_offs_freebies_others,
        regexp_replace(gold_discount, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_gold_discount,
        regexp_replace(brand_pack_discount, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_brand_pack_discount,
        regexp_replace(total, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_total,
        regexp_replace(rating, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_rating,
        regexp_replace(restaurant_compensation_cancellation, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_restaurant_compensation_cancellation,
        regexp_replace(restaurant_penalty_rejection, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_restaurant_penalty_rejection,
        regexp_replace(kpt_duration_minutes, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_kpt_duration_minutes,
        regexp_replace(rider_wait_time_minutes, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_rider_wait_time_minutes,
        regexp_replace(distance, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS s_distance,
        regexp_replace(regexp_replace(order_placed_at, '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g'), '[\s\pZ]+', ' ', 'g') AS s_time
    FROM order_feed o JOIN landed l USING (feed_file_id)
),
amounts AS (
    SELECT *,
        CASE WHEN s_bill_subtotal <> '' THEN CASE WHEN regexp_full_match(replace(s_bill_subtotal, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_bill_subtotal, ',', '') AS DECIMAL(12,2)) END END AS v_bill_subtotal,
        CASE WHEN s_packaging_charges <> '' THEN CASE WHEN regexp_full_match(replace(s_packaging_charges, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_packaging_charges, ',', '') AS DECIMAL(12,2)) END END AS v_packaging_charges,
        CASE WHEN s_restaurant_discount_promo <> '' THEN CASE WHEN regexp_full_match(replace(s_restaurant_discount_promo, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_restaurant_discount_promo, ',', '') AS DECIMAL(12,2)) END END AS v_restaurant_discount_promo,
        CASE WHEN s_restaurant_discount_flat_offs_freebies_others <> '' THEN CASE WHEN regexp_full_match(replace(s_restaurant_discount_flat_offs_freebies_others, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_restaurant_discount_flat_offs_freebies_others, ',', '') AS DECIMAL(12,2)) END END AS v_restaurant_discount_flat_offs_freebies_others,
        CASE WHEN s_gold_discount <> '' THEN CASE WHEN regexp_full_match(replace(s_gold_discount, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_gold_discount, ',', '') AS DECIMAL(12,2)) END END AS v_gold_discount,
        CASE WHEN s_brand_pack_discount <> '' THEN CASE WHEN regexp_full_match(replace(s_brand_pack_discount, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_brand_pack_discount, ',', '') AS DECIMAL(12,2)) END END AS v_brand_pack_discount,
        CASE WHEN s_total <> '' THEN CASE WHEN regexp_full_match(replace(s_total, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_total, ',', '') AS DECIMAL(12,2)) END END AS v_total,
        CASE WHEN s_rating <> '' THEN CASE WHEN regexp_full_match(replace(s_rating, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_rating, ',', '') AS DECIMAL(3,2)) END END AS v_rating,
        CASE WHEN s_restaurant_compensation_cancellation <> '' THEN CASE WHEN regexp_full_match(replace(s_restaurant_compensation_cancellation, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_restaurant_compensation_cancellation, ',', '') AS DECIMAL(12,2)) END END AS v_restaurant_compensation_cancellation,
        CASE WHEN s_restaurant_penalty_rejection <> '' THEN CASE WHEN regexp_full_match(replace(s_restaurant_penalty_rejection, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_restaurant_penalty_rejection, ',', '') AS DECIMAL(12,2)) END END AS v_restaurant_penalty_rejection,
        CASE WHEN s_kpt_duration_minutes <> '' THEN CASE WHEN regexp_full_match(replace(s_kpt_duration_minutes, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_kpt_duration_minutes, ',', '') AS DECIMAL(10,2)) END END AS v_kpt_duration_minutes,
        CASE WHEN s_rider_wait_time_minutes <> '' THEN CASE WHEN regexp_full_match(replace(s_rider_wait_time_minutes, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(s_rider_wait_time_minutes, ',', '') AS DECIMAL(10,2)) END END AS v_rider_wait_time_minutes,
        CASE WHEN s_distance <> '' THEN
            CASE WHEN starts_with(trim(replace(lower(s_distance), 'km', '')), '<') THEN CAST(0.5 AS DECIMAL(10,2))
                 WHEN regexp_full_match(regexp_replace(replace(lower(s_distance), 'km', ''), '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 THEN TRY_CAST(regexp_replace(replace(lower(s_distance), 'km', ''), '^[\s\pZ\x{1c}-\x{1f}]+|[\s\pZ\x{1c}-\x{1f}]+$', '', 'g') AS DECIMAL(10,2)) END END AS v_distance,
        CASE WHEN s_time <> '' AND regexp_full_match(s_time, '([0-9]{1,2}):([0-9]{1,2}) ([AaPp][Mm]), ([A-Za-z]+) ([0-9]{1,2}) ([0-9]{4})')
             AND CAST(regexp_extract(s_time, '^([0-9]{1,2}):', 1) AS INT) BETWEEN 1 AND 12
             AND CAST(regexp_extract(s_time, ':([0-9]{1,2}) ', 1) AS INT) BETWEEN 0 AND 59
             AND list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s_time, ', ([A-Za-z]+) ', 1))) IS NOT NULL
        THEN try(make_timestamp(
            CAST(regexp_extract(s_time, '([0-9]{4})$', 1) AS BIGINT),
            CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(s_time, ', ([A-Za-z]+) ', 1))) AS BIGINT),
            CAST(regexp_extract(s_time, ' ([0-9]{1,2}) [0-9]{4}$', 1) AS BIGINT),
            CAST(CAST(regexp_extract(s_time, '^([0-9]{1,2}):', 1) AS INT) % 12 + CASE WHEN lower(regexp_extract(s_time, ' ([AaPp][Mm]),', 1)) = 'pm' THEN 12 ELSE 0 END AS BIGINT),
            CAST(regexp_extract(s_time, ':([0-9]{1,2}) ', 1) AS BIGINT),
            0)) END AS v_time
    FROM stripped
),
flagged AS (
    SELECT *,
        (s_bill_subtotal <> '' AND v_bill_subtotal IS NULL) OR (s_packaging_charges <> '' AND v_packaging_charges IS NULL)
        OR (s_restaurant_discount_promo <> '' AND v_restaurant_discount_promo IS NULL)
        OR (s_restaurant_discount_flat_offs_freebies_others <> '' AND v_restaurant_discount_flat_offs_freebies_others IS NULL)
        OR (s_gold_discount <> '' AND v_gold_discount IS NULL) OR (s_brand_pack_discount <> '' AND v_brand_pack_discount IS NULL)
        OR (s_total <> '' AND v_total IS NULL) OR (s_rating <> '' AND v_rating IS NULL)
        OR (s_restaurant_compensation_cancellation <> '' AND v_restaurant_compensation_cancellation IS NULL)
        OR (s_restaurant_penalty_rejection <> '' AND v_restaurant_penalty_rejection IS NULL)
        OR (s_kpt_duration_minutes <> '' AND v_kpt_duration_minutes IS NULL)
        OR (s_rider_wait_time_minutes <> '' AND v_rider_wait_time_minutes IS NULL)
        OR (s_distance <> '' AND v_distance IS NULL) OR (s_time <> '' AND v_time IS NULL)
        OR length(restaurant_id) > 50 OR length(restaurant_name) > 255 OR length(subzone) > 255 OR length(city) > 100
        OR length(order_id) > 50 OR length(order_status) > 50 OR length(delivery) > 50 OR length(discount_construct) > 255
        OR length(cancellation_rejection_reason) > 500 OR length(order_ready_marked) > 100
        OR length(customer_complaint_tag) > 255 OR length(customer_id) > 255 OR length(path) > 255 AS bad_line
    FROM amounts
),
accepted AS (
    SELECT l.feed_file_id FROM landed l, required r
    WHERE len(list_filter(r.req, lambda x: NOT list_contains(l.header, x))) = 0
       OR NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.feed_file_id = l.feed_file_id)
    EXCEPT
    SELECT feed_file_id FROM flagged WHERE coalesce(bad_line, false)
)
SELECT restaurant_id, restaurant_name, subzone, city, order_id, v_time AS order_placed_at, order_status, delivery,
       v_distance AS distance, items_in_order, nullif(instructions, '') AS instructions,
       nullif(discount_construct, '') AS discount_construct, v_bill_subtotal AS bill_subtotal,
       v_packaging_charges AS packaging_charges, v_restaurant_discount_promo AS restaurant_discount_promo,
       v_restaurant_discount_flat_offs_freebies_others AS restaurant_discount_flat_offs_freebies_others,
       v_gold_discount AS gold_discount, v_brand_pack_discount AS brand_pack_discount, v_total AS total,
       v_rating AS rating, nullif(review, '') AS review,
       nullif(cancellation_rejection_reason, '') AS cancellation_rejection_reason,
       v_restaurant_compensation_cancellation AS restaurant_compensation_cancellation,
       v_restaurant_penalty_rejection AS restaurant_penalty_rejection,
       v_kpt_duration_minutes AS kpt_duration_minutes, v_rider_wait_time_minutes AS rider_wait_time_minutes,
       nullif(order_ready_marked, '') AS order_ready_marked, nullif(customer_complaint_tag, '') AS customer_complaint_tag,
       customer_id, path AS source_file_name, load_date, TIMESTAMP '2025-06-01 00:00:00' AS loaded_at
FROM flagged WHERE feed_file_id IN (SELECT feed_file_id FROM accepted)
UNION ALL
SELECT restaurant_id, restaurant_name, subzone, city, order_id, order_placed_at, order_status, delivery, distance,
       CAST(items_in_order AS VARCHAR), instructions, discount_construct, bill_subtotal, packaging_charges,
       restaurant_discount_promo, restaurant_discount_flat_offs_freebies_others, gold_discount, brand_pack_discount,
       total, rating, review, cancellation_rejection_reason, restaurant_compensation_cancellation,
       restaurant_penalty_rejection, kpt_duration_minutes, rider_wait_time_minutes, order_ready_marked,
       customer_complaint_tag, customer_id, source_file_name, load_date, loaded_at
FROM staging_legacy WHERE load_date NOT IN (SELECT load_date FROM landed)
