, stamped AS (
    SELECT *, strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE AS dday
    FROM ingest_sales WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
),
valid AS (
    SELECT * FROM stamped
    QUALIFY file_name = max(file_name) OVER (PARTITION BY transaction_id, product_id, dday)
),
deliveries AS (
    SELECT transaction_id, product_id, dday, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
        sum(total_price)::DECIMAL(37,10) AS total_price,
        list_sort(list(concat_ws('|', coalesce(transaction_date::VARCHAR, '-'),
            coalesce(customer_id, '-'), coalesce(store_id, '-'),
            coalesce(quantity::VARCHAR, '-'), coalesce(total_price::VARCHAR, '-')))) AS content
    FROM valid GROUP BY ALL
),
versions AS (
    SELECT * FROM deliveries
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY transaction_id, product_id ORDER BY dday)
)
SELECT transaction_id, product_id,
    (row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY dday))::INTEGER AS version,
    dday AS valid_from,
    lead(dday) OVER (PARTITION BY transaction_id, product_id ORDER BY dday) AS valid_to,
    lines, quantity, total_price
FROM versions
