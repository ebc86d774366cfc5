SELECT load_date, count(*) AS row_count FROM staging GROUP BY load_date
