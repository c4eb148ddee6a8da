SELECT 'customers_raw' AS table_name, (SELECT count(*) FROM ingest_customers) > 0 AS ready
UNION ALL SELECT 'products_raw', (SELECT count(*) FROM ingest_products) > 0
UNION ALL SELECT 'stores_raw', (SELECT count(*) FROM ingest_stores) > 0
UNION ALL SELECT 'sales_transaction_raw', (SELECT count(*) FROM ingest_sales) > 0
