SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC NULLS LAST, restaurant_id) AS INTEGER) AS city_rank,
       restaurant_id, restaurant_name, total_orders, total_revenue
FROM (SELECT f.restaurant_id, d.restaurant_name, d.city, count(*) AS total_orders,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
      FROM fact f JOIN dim_restaurant d USING (restaurant_id) GROUP BY ALL)
QUALIFY city_rank <= 3
