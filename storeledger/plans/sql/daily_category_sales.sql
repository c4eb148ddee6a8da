SELECT s.transaction_date AS date, p.category,
    sum(CASE WHEN s.quantity <> 0 THEN s.total_price END)::DECIMAL(28,2) AS total_sales,
    sum(s.quantity)::BIGINT AS total_qty, count(*) AS lines
FROM stg_sales_transaction s LEFT JOIN dim_product p ON s.product_id = p.product_id
GROUP BY 1, 2
