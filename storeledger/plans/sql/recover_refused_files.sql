, usable AS (
    SELECT s.*, f.bad_date_rows + f.fractional_quantity_rows > 0 AS added
    FROM sales_lines s JOIN file_status f USING (file_name)
    WHERE NOT s.bad_date AND NOT s.bad_quantity
),
day_lines AS (
    SELECT transaction_date AS date, count(*) AS recovered_lines FROM usable WHERE added GROUP BY 1
),
day_sales AS (
    SELECT transaction_date AS date,
        sum(CASE WHEN quantity <> 0 AND NOT added THEN total_price::DECIMAL(18,2) END) AS sales_before,
        sum(CASE WHEN quantity <> 0 THEN total_price::DECIMAL(18,2) END) AS sales_after
    FROM usable s
    LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
    LEFT JOIN dim_product p ON s.product_id = p.product_id
    LEFT JOIN dim_store st ON s.store_id = st.store_id
    GROUP BY 1
)
SELECT l.date, recovered_lines, sales_before::DECIMAL(28,2), sales_after::DECIMAL(28,2)
FROM day_lines l JOIN day_sales d ON l.date IS NOT DISTINCT FROM d.date
