SELECT 'stg_customers' AS dataset, 'staging' AS layer, 'view' AS kind,
    (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL SELECT 'stg_products', 'staging', 'view', (SELECT count(*) FROM stg_products)
UNION ALL SELECT 'stg_stores', 'staging', 'view', (SELECT count(*) FROM stg_stores)
UNION ALL SELECT 'stg_sales_transaction', 'staging', 'view', (SELECT count(*) FROM stg_sales_transaction)
UNION ALL SELECT 'dim_customer', 'mart', 'view', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_product', 'mart', 'view', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_store', 'mart', 'view', (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'fact_sales', 'mart', 'view', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'daily_sales_kpi', 'analytics', 'view',
    (SELECT count(DISTINCT transaction_date) + max(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) FROM fact_sales)
UNION ALL SELECT 'daily_store_sales', 'analytics', 'table',
    (SELECT count(*) FROM (SELECT DISTINCT transaction_date, store_id, store_name, store_city FROM fact_sales))
UNION ALL SELECT 'customer_features', 'analytics', 'table', (SELECT count(*) FROM dim_customer)
