WITH k AS (SELECT * FROM staging WHERE order_id IS NOT NULL AND order_id <> ''),
     v AS (SELECT order_id, count(*) AS version_count, sum(n) AS row_count FROM
             (SELECT COLUMNS(* EXCLUDE (source_file_name, load_date, loaded_at)), count(*) AS n FROM k GROUP BY ALL) GROUP BY order_id)
SELECT v.order_id, v.version_count, CAST(v.row_count AS BIGINT) AS row_count,
       (SELECT count(DISTINCT load_date) FROM k WHERE k.order_id = v.order_id) AS load_date_count
FROM v WHERE version_count >= 2
