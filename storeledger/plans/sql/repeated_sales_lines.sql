, rep AS (
    SELECT file_name, transaction_id, transaction_date, customer_id, product_id, store_id,
        quantity, total_price AS price_text FROM sales_transaction_raw
    UNION ALL
    SELECT file_name, transaction_id, transaction_date, customer_id, product_id, store_id,
        quantity, unit_price FROM sales_unit_price_raw
)
SELECT *, count(*) AS copies FROM rep GROUP BY ALL HAVING count(*) >= 2
