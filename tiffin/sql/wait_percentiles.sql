WITH w AS (SELECT delivery_partner, rider_wait_time_minutes AS v,
                  row_number() OVER (PARTITION BY delivery_partner ORDER BY rider_wait_time_minutes) AS rk,
                  count(*) OVER (PARTITION BY delivery_partner) AS n
           FROM fact WHERE rider_wait_time_minutes IS NOT NULL)
SELECT delivery_partner, any_value(n) AS wait_count,
       min(v) FILTER (WHERE rk * 100 >= 50 * n) AS p50,
       min(v) FILTER (WHERE rk * 100 >= 90 * n) AS p90,
       min(v) FILTER (WHERE rk * 100 >= 99 * n) AS p99
FROM w GROUP BY delivery_partner
