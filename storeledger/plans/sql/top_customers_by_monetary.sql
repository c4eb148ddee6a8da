, spend AS (
    SELECT customer_id, sum(gross_sales)::DECIMAL(28,2) AS monetary
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1 HAVING sum(gross_sales) IS NOT NULL
),
ranked AS (SELECT *, (rank() OVER (ORDER BY monetary DESC))::BIGINT AS monetary_rank FROM spend)
SELECT * FROM ranked WHERE monetary_rank <= 100
