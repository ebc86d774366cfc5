SELECT order_date, daily_orders, daily_revenue,
       CAST(sum(daily_orders) OVER w AS BIGINT) AS rolling_7day_orders,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(22,2)) AS rolling_7day_revenue
FROM (SELECT order_date, count(*) AS daily_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS daily_revenue
      FROM fact WHERE order_date IS NOT NULL GROUP BY order_date)
WINDOW w AS (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
