SELECT load_date, CAST(load_date - CAST(order_placed_at AS DATE) AS INTEGER) AS lag_days, count(*) AS row_count
FROM staging GROUP BY ALL
