SELECT transaction_date AS date, store_region, sum(gross_sales)::DECIMAL(28,2) AS total_sales,
    sum(quantity)::BIGINT AS total_qty, count(DISTINCT store_id) AS stores
FROM fact_sales GROUP BY 1, 2
