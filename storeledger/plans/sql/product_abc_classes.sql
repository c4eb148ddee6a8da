, per_product AS (
    SELECT product_id, sum(gross_sales)::DECIMAL(28,2) AS sales
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1
),
placed AS (
    SELECT p.*, (SELECT sum(o.sales) FROM per_product o WHERE o.sales > 0) AS total,
        (SELECT coalesce(sum(o.sales), 0) FROM per_product o WHERE o.sales > p.sales) AS above
    FROM per_product p
)
SELECT product_id, sales,
    CASE WHEN sales > 0 THEN above::DOUBLE / total::DOUBLE ELSE 1.0::DOUBLE END AS share_above,
    CASE WHEN sales > 0 AND above * 100 < total * 80 THEN 'A'
        WHEN sales > 0 AND above * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed
