, stamped AS (
    SELECT *, strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE AS dday
    FROM ingest_sales
),
latest AS (
    SELECT transaction_id, product_id, max((dday, file_name)) AS best FROM stamped
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT s.transaction_id, s.transaction_date, s.customer_id, s.product_id, s.store_id, s.quantity,
    s.total_price, s.file_name
FROM stamped s LEFT JOIN latest l
  ON s.transaction_id = l.transaction_id AND s.product_id = l.product_id
WHERE l.best IS NULL OR s.file_name = l.best[2]
