, items AS (
    SELECT DISTINCT transaction_id, product_id FROM stg_sales_transaction
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
),
support AS (SELECT product_id, count(*) AS c FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS transactions
    FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.transactions,
    p.transactions::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM items) / (sa.c * sb.c)
        AS lift
FROM pairs p JOIN support sa ON sa.product_id = p.product_a
JOIN support sb ON sb.product_id = p.product_b
