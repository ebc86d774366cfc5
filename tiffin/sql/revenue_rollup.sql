SELECT CAST(CASE grouping(city, subzone, restaurant_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level, city, subzone, restaurant_id,
       count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact f JOIN dim_restaurant d USING (restaurant_id)
GROUP BY ROLLUP (city, subzone, restaurant_id)
