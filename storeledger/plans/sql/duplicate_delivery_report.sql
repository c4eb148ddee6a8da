, dd AS (
    SELECT *, strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE AS dday
    FROM ingest_sales
)
SELECT transaction_id, transaction_date, customer_id, product_id, store_id, quantity, total_price,
    count(DISTINCT file_name) AS files,
    arg_min(file_name, (dday, file_name)) AS first_file,
    arg_max(file_name, (dday, file_name)) AS last_file
FROM dd GROUP BY ALL HAVING count(DISTINCT file_name) >= 2
