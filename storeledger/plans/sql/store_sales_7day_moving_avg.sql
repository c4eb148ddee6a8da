, daily AS (
    SELECT store_id, transaction_date AS date, sum(gross_sales)::DECIMAL(28,2) AS daily_sales
    FROM fact_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
),
w AS (
    SELECT store_id, date, (sum(coalesce(daily_sales, 0)) OVER (PARTITION BY store_id ORDER BY date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::DECIMAL(38,2) AS sales_7d
    FROM daily
)
SELECT store_id, date, sales_7d, sales_7d::DOUBLE / 7 AS avg_7d FROM w
