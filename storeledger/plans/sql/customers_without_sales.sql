SELECT * FROM dim_customer c
WHERE c.customer_id IS NULL
   OR c.customer_id NOT IN (SELECT customer_id FROM fact_sales WHERE customer_id IS NOT NULL)
