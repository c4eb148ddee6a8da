, cells AS (
    SELECT 'customers_raw' AS table_name, column_name, v
    FROM customers_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products_raw', column_name, v
    FROM products_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stores_raw', column_name, v
    FROM stores_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_transaction_raw', column_name, v
    FROM sales_transaction_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_unit_price_raw', column_name, v
    FROM sales_unit_price_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS rows,
    count(*) FILTER (WHERE v IS NULL) AS null_cells,
    count(*) FILTER (WHERE v = '') AS blank_cells,
    count(*) FILTER (WHERE v <> '' AND list_contains(toks, v)) AS token_cells,
    count(DISTINCT v) AS distinct_values,
    max(length(v))::INTEGER AS max_length
FROM cells, params GROUP BY 1, 2
