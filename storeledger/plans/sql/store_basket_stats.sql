, per_basket AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, transaction_id,
        count(*) AS lines, sum(CASE WHEN quantity <> 0 THEN total_price END) AS value
    FROM stg_sales_transaction
    WHERE store_id IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY 1, 2, 3
),
per AS (
    SELECT store_id, month, count(*) AS baskets, sum(lines)::BIGINT AS lines,
        sum(value)::DECIMAL(28,2) AS total_value, count(value) AS valued
    FROM per_basket GROUP BY 1, 2
)
SELECT store_id, month, baskets, lines, total_value,
    CASE WHEN valued > 0 AND total_value IS NOT NULL THEN
        ((sign(total_value))::HUGEINT
          * ((abs((total_value * 100)::HUGEINT) * 20000000000 + valued::HUGEINT)
             // (2 * valued::HUGEINT)))::DECIMAL(38,0) * 0.000000000001::DECIMAL(13,12)
    END::DECIMAL(38,12) AS avg_basket_value,
    lines::DOUBLE / baskets AS avg_lines
FROM per
