SELECT (strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE
        - transaction_date)::INTEGER AS lag_days,
    count(*) AS lines, count(DISTINCT file_name) AS files,
    count(DISTINCT transaction_id) AS transactions
FROM ingest_sales WHERE transaction_date IS NOT NULL GROUP BY 1
