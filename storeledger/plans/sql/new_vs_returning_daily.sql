, days AS (
    SELECT DISTINCT customer_id, transaction_date AS date
    FROM fact_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(date) AS first_date FROM days GROUP BY 1)
SELECT date, count(*) FILTER (WHERE date = first_date) AS new_customers,
    count(*) FILTER (WHERE date > first_date) AS returning_customers
FROM days JOIN firsts USING (customer_id) GROUP BY date
