, monthly AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month,
        sum(gross_sales)::DECIMAL(28,2) AS sales
    FROM fact_sales WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.store_id, c.month, c.sales, p.sales AS sales_prev_year,
    CASE WHEN c.sales IS NOT NULL AND p.sales IS NOT NULL AND p.sales <> 0 THEN
        (c.sales - p.sales)::DOUBLE / p.sales::DOUBLE END AS growth
FROM monthly c LEFT JOIN monthly p
  ON c.store_id IS NOT DISTINCT FROM p.store_id AND p.month = c.month - INTERVAL 12 MONTH
WHERE year(c.month) = 2024
