, ts AS (
    SELECT transaction_id, count(DISTINCT product_id) AS distinct_products
    FROM stg_sales_transaction WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT distinct_products, count(*) AS transactions,
    count(*)::DOUBLE / (SELECT count(*) FROM ts) AS share
FROM ts GROUP BY 1
