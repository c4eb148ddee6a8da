, delivered AS (
    SELECT transaction_date AS d, total_price::DECIMAL(18,2) AS amount,
        strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]*$', 1), '%Y%m%d')::DATE - transaction_date AS delay
    FROM ingest_sales
    WHERE transaction_date IS NOT NULL AND total_price IS NOT NULL AND quantity <> 0
),
growth AS (
    SELECT n,
        coalesce(sum(amount) FILTER (WHERE delay <= n + 1), 0)::DOUBLE AS grown,
        coalesce(sum(amount) FILTER (WHERE delay <= n), 0)::DOUBLE AS base
    FROM range(30) r(n) LEFT JOIN delivered ON d + n::INTEGER + 1 <= DATE '2024-11-30'
    GROUP BY n
),
ahead AS (
    SELECT r.n, product(CASE WHEN base = 0 THEN 1 ELSE grown / base END) AS factor
    FROM range(30) r(n) JOIN growth g ON g.n >= r.n GROUP BY r.n
)
SELECT DATE '2024-11-30' - n::INTEGER AS date,
    coalesce(sum(amount) FILTER (WHERE delay <= n), 0)::DECIMAL(28,2) AS reported_sales,
    coalesce(sum(amount) FILTER (WHERE delay <= n), 0)::DOUBLE * any_value(factor) AS expected_sales,
    coalesce(sum(amount) FILTER (WHERE delay <= 30), 0)::DECIMAL(28,2) AS final_sales
FROM ahead LEFT JOIN delivered ON d = DATE '2024-11-30' - n::INTEGER
GROUP BY n
