SELECT product_id, date_trunc('month', transaction_date)::DATE AS month,
    sum(quantity)::BIGINT AS units, sum(gross_sales)::DECIMAL(28,2) AS sales,
    count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY 1, 2
