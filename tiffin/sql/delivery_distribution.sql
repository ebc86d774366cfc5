SELECT delivery, count(*) AS order_count FROM staging GROUP BY delivery
