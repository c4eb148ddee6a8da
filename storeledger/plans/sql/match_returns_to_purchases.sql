, numbered AS (
    SELECT *, row_number() OVER () AS n FROM stg_sales_transaction WHERE quantity < 0
),
matched AS (
    SELECT r.n, max(s.transaction_date) FILTER (s.quantity > 0) AS purchase_date,
        coalesce(sum(s.quantity::BIGINT) FILTER (s.quantity > 0), 0)::BIGINT AS bought_units,
        sum(-s.quantity::BIGINT) FILTER (s.quantity < 0)::BIGINT AS returned_units
    FROM numbered r JOIN stg_sales_transaction s
        ON s.customer_id = r.customer_id AND s.product_id = r.product_id
        AND s.transaction_date <= r.transaction_date
    GROUP BY r.n
)
SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity,
    purchase_date, date_diff('day', purchase_date, transaction_date)::INT AS days_held,
    bought_units, returned_units, returned_units <= bought_units AS covered
FROM numbered LEFT JOIN matched USING (n)
