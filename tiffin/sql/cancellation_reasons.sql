SELECT order_status, cancellation_rejection_reason, count(*) AS order_count,
       CAST(sum(restaurant_compensation_cancellation) AS DECIMAL(22,2)) AS compensation_total,
       CAST(sum(restaurant_penalty_rejection) AS DECIMAL(22,2)) AS penalty_total
FROM staging WHERE cancellation_rejection_reason IS NOT NULL GROUP BY ALL
