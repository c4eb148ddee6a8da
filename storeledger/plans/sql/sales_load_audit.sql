, audit_text AS (
    SELECT file_name, transaction_id, transaction_date, customer_id, product_id, store_id,
        quantity, total_price AS price FROM sales_transaction_raw
    UNION ALL
    SELECT file_name, transaction_id, transaction_date, customer_id, product_id, store_id,
        quantity, unit_price FROM sales_unit_price_raw
),
audit_counts AS (
    SELECT file_name, count(*) AS rows,
        sum((transaction_id IS NULL OR list_contains(toks, transaction_id))::INT
          + (transaction_date IS NULL OR list_contains(toks, transaction_date))::INT
          + (customer_id IS NULL OR list_contains(toks, customer_id))::INT
          + (product_id IS NULL OR list_contains(toks, product_id))::INT
          + (store_id IS NULL OR list_contains(toks, store_id))::INT
          + (quantity IS NULL OR list_contains(toks, quantity))::INT
          + (price IS NULL OR list_contains(toks, price))::INT)::BIGINT AS null_token_cells,
        count(*) FILTER (WHERE quantity IS NOT NULL AND NOT list_contains(toks, quantity)
                         AND NOT regexp_full_match(quantity, num_re)) AS junk_quantity,
        count(*) FILTER (WHERE price IS NOT NULL AND NOT list_contains(toks, price)
                         AND NOT regexp_full_match(price, num_re)) AS junk_price
    FROM audit_text, params GROUP BY file_name
)
SELECT a.file_name,
    CASE WHEN s.bad_date_rows > 0 OR s.fractional_quantity_rows > 0 THEN 'refused'
         ELSE 'loaded' END AS status,
    a.rows, a.null_token_cells, a.junk_quantity, a.junk_price
FROM audit_counts a JOIN file_status s USING (file_name)
