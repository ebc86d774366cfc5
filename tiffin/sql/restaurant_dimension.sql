-- Restaurant dimension without keys: the per-column maximum attributes of each id.
SELECT restaurant_id, max(restaurant_name) AS restaurant_name, max(subzone) AS subzone, max(city) AS city
FROM staging WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
