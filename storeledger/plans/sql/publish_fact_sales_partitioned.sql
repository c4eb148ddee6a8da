SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM fact_sales
