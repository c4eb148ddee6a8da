, items AS (
    SELECT DISTINCT store_id, date_trunc('month', transaction_date)::DATE AS month,
        transaction_id, product_id
    FROM stg_sales_transaction WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
),
tagged AS (
    SELECT i.*, c.category FROM items i
    LEFT JOIN (SELECT DISTINCT product_id, category FROM dim_product) c USING (product_id)
),
baskets AS (
    SELECT store_id, month, count(DISTINCT transaction_id) AS n FROM items GROUP BY ALL
),
mix AS (
    SELECT store_id, month, category, count(DISTINCT transaction_id) AS baskets, count(*) AS items
    FROM tagged GROUP BY ALL
)
SELECT m.store_id, m.month, m.category, m.baskets, m.baskets / b.n AS basket_share, m.items,
    m.items / sum(m.items) OVER (PARTITION BY m.store_id, m.month) AS item_share
FROM mix m JOIN baskets b
    ON m.store_id IS NOT DISTINCT FROM b.store_id AND m.month IS NOT DISTINCT FROM b.month
