SELECT transaction_id, min(transaction_date) AS transaction_date, count(*) AS lines,
    count(DISTINCT product_id) AS distinct_products, sum(quantity)::BIGINT AS total_qty,
    sum(CASE WHEN quantity <> 0 THEN total_price END)::DECIMAL(28,2) AS total_amount
FROM stg_sales_transaction WHERE transaction_id IS NOT NULL GROUP BY transaction_id
