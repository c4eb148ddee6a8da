, days AS (
    SELECT DISTINCT store_id, transaction_date AS date FROM fact_sales
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
),
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY store_id ORDER BY date) - 1 AS gap FROM days
)
SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
    ((max(date) - min(date)) + 1 - count(*))::BIGINT AS idle_days,
    coalesce(max(gap), 0)::INTEGER AS longest_idle_run
FROM gaps GROUP BY store_id
