-- Daily mart with status compared ignoring letter case and trailing spaces.
SELECT order_date, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(CAST(sum(total_amount) * 100 AS HUGEINT) * 10000 // nullif(count(total_amount), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_order_value,
       CAST(CAST(CAST(sum(distance_km) * 100 AS HUGEINT) * 10000 // nullif(count(distance_km), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_distance_km,
       CAST(CAST(CAST(sum(kpt_duration_minutes) * 100 AS HUGEINT) * 10000 // nullif(count(kpt_duration_minutes), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_kpt_minutes,
       CAST(CAST(CAST(sum(rider_wait_time_minutes) * 100 AS HUGEINT) * 10000 // nullif(count(rider_wait_time_minutes), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_rider_wait_minutes,
       count(*) FILTER (WHERE rtrim(lower(order_status), ' ') = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE rtrim(lower(order_status), ' ') <> 'delivered') AS non_delivered_orders
FROM fact GROUP BY order_date
