SELECT 'stg_sales_transaction' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule,
    count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM stg_sales_transaction
UNION ALL SELECT 'stg_sales_transaction', 'transaction_date', 'not_null',
    count(*) FILTER (WHERE transaction_date IS NULL) FROM stg_sales_transaction
UNION ALL SELECT 'stg_sales_transaction', 'customer_id', 'not_null',
    count(*) FILTER (WHERE customer_id IS NULL) FROM stg_sales_transaction
UNION ALL SELECT 'stg_sales_transaction', 'product_id', 'not_null',
    count(*) FILTER (WHERE product_id IS NULL) FROM stg_sales_transaction
UNION ALL SELECT 'stg_sales_transaction', 'store_id', 'not_null',
    count(*) FILTER (WHERE store_id IS NULL) FROM stg_sales_transaction
UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null',
    count(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers
UNION ALL SELECT 'stg_products', 'product_id', 'not_null',
    count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
UNION ALL SELECT 'stg_stores', 'store_id', 'not_null',
    count(*) FILTER (WHERE store_id IS NULL) FROM stg_stores
UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', count(*) FROM (
    SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'dim_product', 'product_id', 'unique', count(*) FROM (
    SELECT product_id FROM dim_product WHERE product_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'dim_store', 'store_id', 'unique', count(*) FROM (
    SELECT store_id FROM dim_store WHERE store_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer', 'customer_gender', 'accepted_values',
    count(*) FILTER (WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('M', 'F'))
    FROM dim_customer
UNION ALL SELECT 'fact_sales', 'customer_id', 'relationship', count(*) FROM fact_sales f
    WHERE f.customer_id IS NOT NULL
      AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'product_id', 'relationship', count(*) FROM fact_sales f
    WHERE f.product_id IS NOT NULL
      AND f.product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'store_id', 'relationship', count(*) FROM fact_sales f
    WHERE f.store_id IS NOT NULL
      AND f.store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
