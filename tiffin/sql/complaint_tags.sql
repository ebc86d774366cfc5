SELECT delivery_partner, customer_complaint_tag, count(*) AS order_count,
       CAST(CAST(CAST(sum(rider_wait_time_minutes) * 100 AS HUGEINT) * 10000 // nullif(count(rider_wait_time_minutes), 0) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_rider_wait_minutes
FROM fact WHERE customer_complaint_tag IS NOT NULL GROUP BY ALL
