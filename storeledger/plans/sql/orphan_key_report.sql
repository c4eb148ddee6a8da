SELECT 'customer' AS dimension, count(*) AS lines, count(DISTINCT customer_id) AS distinct_keys,
    sum(CASE WHEN quantity <> 0 THEN total_price END)::DECIMAL(28,2) AS gross_sales
FROM stg_sales_transaction
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id),
    sum(CASE WHEN quantity <> 0 THEN total_price END)::DECIMAL(28,2)
FROM stg_sales_transaction
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'store', count(*), count(DISTINCT store_id),
    sum(CASE WHEN quantity <> 0 THEN total_price END)::DECIMAL(28,2)
FROM stg_sales_transaction
WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
