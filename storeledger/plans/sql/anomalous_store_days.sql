, daily AS (
    SELECT store_id, transaction_date AS date, sum(gross_sales)::DECIMAL(28,2) AS daily_sales
    FROM fact_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
    HAVING sum(gross_sales) IS NOT NULL
),
s AS (
    SELECT *, avg(daily_sales::DOUBLE) OVER (PARTITION BY store_id) AS mean,
        stddev_pop(daily_sales::DOUBLE) OVER (PARTITION BY store_id) AS sd
    FROM daily
)
SELECT store_id, date, daily_sales, mean, sd, (daily_sales::DOUBLE - mean) / sd AS z
FROM s WHERE sd > 0 AND abs(daily_sales::DOUBLE - mean) > 3 * sd
