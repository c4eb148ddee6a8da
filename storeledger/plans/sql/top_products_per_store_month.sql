, u AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, product_id,
        sum(quantity)::BIGINT AS units
    FROM fact_sales GROUP BY 1, 2, 3 HAVING sum(quantity) IS NOT NULL
),
r AS (
    SELECT *, (rank() OVER (PARTITION BY store_id, month ORDER BY units DESC))::BIGINT
        AS units_rank FROM u
)
SELECT * FROM r WHERE units_rank <= 5
