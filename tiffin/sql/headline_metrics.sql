-- Headline figures over all fact rows.
SELECT count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(CAST(sum(total_amount) * 100 AS HUGEINT) * 10000 // nullif(count(total_amount), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_order_value,
       CAST(CAST(CAST(sum(rider_wait_time_minutes) * 100 AS HUGEINT) * 10000 // nullif(count(rider_wait_time_minutes), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_rider_wait_minutes,
       CAST(CAST((20000 * count(*) FILTER (WHERE rider_wait_time_minutes > 10) + count(*)) // nullif(2 * count(*), 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS high_rider_wait_rate_pct
FROM fact
