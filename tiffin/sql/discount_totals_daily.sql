SELECT order_date, count(*) AS order_count,
       CAST(sum(bill_subtotal) AS DECIMAL(22,2)) AS bill_subtotal,
       CAST(sum(packaging_charges) AS DECIMAL(22,2)) AS packaging_charges,
       CAST(sum(restaurant_discount_promo) AS DECIMAL(22,2)) AS restaurant_discount_promo,
       CAST(sum(restaurant_discount_flat_offs_freebies_others) AS DECIMAL(22,2)) AS restaurant_discount_flat_offs_freebies_others,
       CAST(sum(gold_discount) AS DECIMAL(22,2)) AS gold_discount,
       CAST(sum(brand_pack_discount) AS DECIMAL(22,2)) AS brand_pack_discount,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
       count(discount_construct) AS discounted_orders
FROM fact GROUP BY order_date
