, m AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month,
        sum(gross_sales)::DECIMAL(28,2) AS total_sales, sum(quantity)::BIGINT AS total_qty,
        count(DISTINCT customer_id) AS unique_customers, count(DISTINCT transaction_id) AS orders
    FROM fact_sales GROUP BY 1
)
SELECT *,
    CASE WHEN orders > 0 AND total_sales IS NOT NULL THEN
        ((sign(total_sales))::HUGEINT
          * ((abs((total_sales * 100)::HUGEINT) * 20000000000 + orders::HUGEINT)
             // (2 * orders::HUGEINT)))::DECIMAL(38,0) * 0.000000000001::DECIMAL(13,12)
    END::DECIMAL(38,12) AS avg_order_value
FROM m
