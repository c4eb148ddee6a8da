SELECT store_id, product_id,
    coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS sold_units,
    coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0)::BIGINT AS returned_units,
    CASE WHEN coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) > 0 THEN
        coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0)::DOUBLE
        / sum(CASE WHEN quantity > 0 THEN quantity END)
    END AS return_rate
FROM stg_sales_transaction GROUP BY 1, 2
