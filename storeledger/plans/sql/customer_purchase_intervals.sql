SELECT customer_id, count(DISTINCT transaction_date) AS purchase_days,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    CASE WHEN count(DISTINCT transaction_date) >= 2 THEN
        (max(transaction_date) - min(transaction_date))::DOUBLE / (count(DISTINCT transaction_date) - 1)
    END AS avg_gap_days
FROM stg_sales_transaction
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id
