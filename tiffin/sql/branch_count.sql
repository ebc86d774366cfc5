-- Distinct restaurant ids per exact name.
SELECT restaurant_name, count(DISTINCT restaurant_id) AS branch_count FROM dim_restaurant GROUP BY restaurant_name
