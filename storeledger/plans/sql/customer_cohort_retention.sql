, act AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM fact_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month,
    ((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month))::INTEGER
        AS months_since,
    s.cohort_size, count(*) AS active_customers,
    count(*)::DOUBLE / s.cohort_size AS retention
FROM act a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size
