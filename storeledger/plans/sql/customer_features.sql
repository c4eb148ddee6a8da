, agg AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
        sum(gross_sales)::DECIMAL(28,2) AS monetary, max(transaction_date) AS last_transaction_date
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.customer_signup_date,
    (DATE '2025-01-01' - c.customer_signup_date)::INTEGER AS customer_tenure_days,
    a.frequency, a.monetary, a.last_transaction_date,
    (DATE '2025-01-01' - a.last_transaction_date)::INTEGER AS recency_days,
    CASE WHEN a.frequency > 0 AND a.monetary IS NOT NULL THEN
        ((sign(a.monetary))::HUGEINT
          * ((abs((a.monetary * 100)::HUGEINT) * 20000000000 + a.frequency::HUGEINT)
             // (2 * a.frequency::HUGEINT)))::DECIMAL(38,0) * 0.000000000001::DECIMAL(13,12)
    END::DECIMAL(38,12) AS avg_order_value
FROM dim_customer c LEFT JOIN agg a ON c.customer_id = a.customer_id
