-- Typed raw tables, staging, dimensions and the sales fact, stated in DuckDB
-- SQL over the five landed raw text tables. Job files append their final
-- SELECT (and may add CTEs, starting with a comma).
WITH
params AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
            'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
            '-1.#QNAN'] AS toks,
           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?' AS num_re
),
cust_text AS (
    SELECT
        CASE WHEN list_contains(toks, customer_id) THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN list_contains(toks, customer_name) THEN NULL ELSE customer_name END AS customer_name,
        CASE WHEN list_contains(toks, gender) THEN NULL ELSE gender END AS gender,
        CASE WHEN list_contains(toks, city) THEN NULL ELSE city END AS city,
        CASE WHEN list_contains(toks, signup_date) THEN NULL ELSE signup_date END AS signup_date
    FROM customers_raw, params
),
ingest_customers AS (
    SELECT customer_id, customer_name, gender, city,
        CASE
            WHEN regexp_full_match(regexp_extract(signup_date, '^([^ T]*)', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              OR regexp_full_match(regexp_extract(signup_date, '^([^ T]*)', 1), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN try_cast(replace(regexp_extract(signup_date, '^([^ T]*)', 1), '/', '-') AS DATE)
            WHEN regexp_full_match(regexp_extract(signup_date, '^([^ T]*)', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_cast(
                split_part(regexp_extract(signup_date, '^([^ T]*)', 1), '/', 3) || '-' ||
                split_part(regexp_extract(signup_date, '^([^ T]*)', 1), '/', 1) || '-' ||
                split_part(regexp_extract(signup_date, '^([^ T]*)', 1), '/', 2) AS DATE)
        END AS signup_date
    FROM cust_text
),
ingest_products AS (
    SELECT
        CASE WHEN list_contains(toks, product_id) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN list_contains(toks, product_name) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN list_contains(toks, category) THEN NULL ELSE category END AS category,
        CASE WHEN list_contains(toks, sub_category) THEN NULL ELSE sub_category END AS sub_category,
        CASE WHEN NOT list_contains(toks, price) AND regexp_full_match(price, num_re)
             THEN try_cast(price AS DECIMAL(27,10)) END AS price
    FROM products_raw, params
),
ingest_stores AS (
    SELECT
        CASE WHEN list_contains(toks, store_id) THEN NULL ELSE store_id END AS store_id,
        CASE WHEN list_contains(toks, store_name) THEN NULL ELSE store_name END AS store_name,
        CASE WHEN list_contains(toks, city) THEN NULL ELSE city END AS city,
        CASE WHEN list_contains(toks, region) THEN NULL ELSE region END AS region
    FROM stores_raw, params
),
sales_text AS (
    SELECT
        CASE WHEN list_contains(toks, transaction_id) THEN NULL ELSE transaction_id END AS transaction_id,
        CASE WHEN list_contains(toks, transaction_date) THEN NULL ELSE transaction_date END AS date_text,
        CASE WHEN list_contains(toks, customer_id) THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN list_contains(toks, product_id) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN list_contains(toks, store_id) THEN NULL ELSE store_id END AS store_id,
        CASE WHEN NOT list_contains(toks, quantity) AND regexp_full_match(quantity, num_re)
             THEN quantity END AS qty_text,
        CASE WHEN NOT list_contains(toks, total_price) AND regexp_full_match(total_price, num_re)
             THEN try_cast(total_price AS DECIMAL(27,10)) END AS total_price,
        NULL::DECIMAL(27,10) AS unit_price,
        'total' AS layout,
        file_name
    FROM sales_transaction_raw, params
    UNION ALL
    SELECT
        CASE WHEN list_contains(toks, transaction_id) THEN NULL ELSE transaction_id END,
        CASE WHEN list_contains(toks, transaction_date) THEN NULL ELSE transaction_date END,
        CASE WHEN list_contains(toks, customer_id) THEN NULL ELSE customer_id END,
        CASE WHEN list_contains(toks, product_id) THEN NULL ELSE product_id END,
        CASE WHEN list_contains(toks, store_id) THEN NULL ELSE store_id END,
        CASE WHEN NOT list_contains(toks, quantity) AND regexp_full_match(quantity, num_re)
             THEN quantity END,
        NULL::DECIMAL(27,10),
        CASE WHEN NOT list_contains(toks, unit_price) AND regexp_full_match(unit_price, num_re)
             THEN try_cast(unit_price AS DECIMAL(27,10)) END,
        'unit',
        file_name
    FROM sales_unit_price_raw, params
),
sales_parsed AS (
    SELECT *,
        regexp_extract(date_text, '^([^ T]*)', 1) AS date_part,
        try_cast(qty_text AS DOUBLE) AS qty_double,
        try_cast(qty_text AS DECIMAL(38,18)) AS qty_dec
    FROM sales_text
),
sales_flagged AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date_part, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              OR regexp_full_match(date_part, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN try_cast(replace(date_part, '/', '-') AS DATE)
            WHEN regexp_full_match(date_part, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_cast(split_part(date_part, '/', 3) || '-' || split_part(date_part, '/', 1)
                          || '-' || split_part(date_part, '/', 2) AS DATE)
        END AS tdate,
        coalesce(qty_double > 2147483647 OR qty_double < -2147483648
                 OR qty_dec <> floor(qty_dec), false) AS bad_quantity
    FROM sales_parsed
),
sales_lines AS (
    SELECT transaction_id, tdate AS transaction_date, customer_id, product_id, store_id,
        CASE WHEN NOT bad_quantity THEN qty_dec::INTEGER END AS quantity,
        CASE WHEN layout = 'total' THEN total_price
             ELSE try_cast((CASE WHEN NOT bad_quantity THEN qty_dec::INTEGER END) * unit_price AS DECIMAL(27,10))
        END AS total_price,
        file_name,
        (date_text IS NOT NULL AND tdate IS NULL) AS bad_date,
        bad_quantity
    FROM sales_flagged
),
file_status AS (
    SELECT file_name, count(*) AS rows,
        count(*) FILTER (WHERE bad_date) AS bad_date_rows,
        count(*) FILTER (WHERE bad_quantity) AS fractional_quantity_rows
    FROM sales_lines GROUP BY file_name
),
ingest_sales AS (
    SELECT transaction_id, transaction_date, customer_id, product_id, store_id, quantity,
           total_price, file_name
    FROM sales_lines
    WHERE file_name IN (SELECT file_name FROM file_status
                        WHERE bad_date_rows = 0 AND fractional_quantity_rows = 0)
),
stg_customers AS (
    SELECT customer_id, customer_name, upper(trim(gender, ' ')) AS customer_gender,
        trim(city, ' ') AS customer_city, signup_date AS customer_signup_date
    FROM ingest_customers
),
stg_products AS (
    SELECT product_id, product_name, trim(category, ' ') AS product_category,
        trim(sub_category, ' ') AS product_sub_category, price AS product_price
    FROM ingest_products
),
stg_stores AS (
    SELECT store_id, store_name, city, region AS store_region FROM ingest_stores
),
stg_sales_transaction AS (
    SELECT transaction_id, customer_id, product_id, store_id, transaction_date, quantity,
        total_price::DECIMAL(18,2) AS total_price,
        CASE WHEN quantity <> 0 AND total_price IS NOT NULL THEN
            ((sign(total_price::DECIMAL(18,2)) * sign(quantity))::HUGEINT
              * ((abs((total_price::DECIMAL(18,2) * 100)::HUGEINT) * 200000000000
                  + abs(quantity)::HUGEINT)
                 // (abs(quantity)::HUGEINT * 2)))::DECIMAL(38,0)
            * 0.0000000000001::DECIMAL(14,13)
        END::DECIMAL(29,13) AS unit_price
    FROM ingest_sales
),
dim_customer AS (
    SELECT customer_id, customer_name, customer_gender, customer_city, customer_signup_date
    FROM stg_customers
),
dim_product AS (
    SELECT product_id, product_name, product_category AS category,
        product_sub_category AS sub_category, product_price AS price
    FROM stg_products
),
dim_store AS (
    SELECT store_id, store_name, city AS store_city, store_region FROM stg_stores
),
fact_sales AS (
    SELECT s.transaction_id, s.transaction_date, s.customer_id, s.product_id, s.store_id,
        s.quantity, s.unit_price,
        CASE WHEN s.quantity <> 0 THEN s.total_price END AS gross_sales,
        c.customer_name, p.product_name, st.store_name, st.store_city, st.store_region
    FROM stg_sales_transaction s
    LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
    LEFT JOIN dim_product p ON s.product_id = p.product_id
    LEFT JOIN dim_store st ON s.store_id = st.store_id
)
