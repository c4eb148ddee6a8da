, copies AS (
    SELECT s.customer_id, s.transaction_id, s.transaction_date,
        strptime(regexp_extract(s.file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE AS delivered,
        CASE WHEN s.quantity <> 0 THEN s.total_price::DECIMAL(18,2) END AS gross_sales
    FROM ingest_sales s
    LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
    LEFT JOIN dim_product p ON s.product_id = p.product_id
    LEFT JOIN dim_store st ON s.store_id = st.store_id
),
snapshots AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INTEGER)) AS snapshot_date FROM range(24) r(n)
),
known AS (
    SELECT snapshot_date, customer_id, count(DISTINCT transaction_id) AS frequency,
        sum(gross_sales)::DECIMAL(28,2) AS monetary, max(transaction_date) AS last_transaction_date
    FROM snapshots JOIN copies ON delivered <= snapshot_date
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, c.customer_id,
    (snapshot_date - c.customer_signup_date)::INTEGER AS customer_tenure_days,
    frequency, monetary, last_transaction_date,
    (snapshot_date - last_transaction_date)::INTEGER AS recency_days,
    CASE WHEN frequency > 0 AND monetary IS NOT NULL THEN
        ((sign(monetary))::HUGEINT
          * ((abs((monetary * 100)::HUGEINT) * 20000000000 + frequency::HUGEINT)
             // (2 * frequency::HUGEINT)))::DECIMAL(38,0) * 0.000000000001::DECIMAL(13,12)
    END::DECIMAL(38,12) AS avg_order_value
FROM dim_customer c JOIN known k ON c.customer_id = k.customer_id
