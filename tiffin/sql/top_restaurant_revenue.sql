-- Ten highest-revenue restaurants with rank.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, restaurant_id) AS INTEGER) AS revenue_rank,
       restaurant_id, restaurant_name, subzone, city, total_orders, total_revenue
FROM (SELECT f.restaurant_id, d.restaurant_name, d.subzone, d.city, count(*) AS total_orders,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
      FROM fact f JOIN dim_restaurant d USING (restaurant_id)
      GROUP BY f.restaurant_id, d.restaurant_name, d.subzone, d.city)
QUALIFY revenue_rank <= 10
