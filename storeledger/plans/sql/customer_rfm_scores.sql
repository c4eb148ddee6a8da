, feats AS (
    SELECT c.customer_id, (DATE '2025-01-01' - a.last_date)::INTEGER AS recency_days,
        a.frequency, a.monetary
    FROM (SELECT DISTINCT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) c
    JOIN (SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
                 sum(gross_sales)::DECIMAL(28,2) AS monetary, max(transaction_date) AS last_date
          FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1) a
      ON c.customer_id = a.customer_id
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
        CASE WHEN recency_days IS NULL THEN 0
             ELSE rank() OVER (ORDER BY recency_days NULLS LAST) - 1 END AS r_below,
        rank() OVER (ORDER BY frequency) - 1 AS f_below
    FROM feats
),
mranked AS (
    SELECT customer_id, rank() OVER (ORDER BY monetary) - 1 AS m_below, count(*) OVER () AS m
    FROM feats WHERE monetary IS NOT NULL
)
SELECT r.customer_id, r.recency_days, r.frequency, r.monetary,
    (5 - floor(5 * r.r_below / r.n))::INTEGER AS r_score,
    (1 + floor(5 * r.f_below / r.n))::INTEGER AS f_score,
    (1 + floor(5 * m.m_below / m.m))::INTEGER AS m_score
FROM ranked r LEFT JOIN mranked m ON r.customer_id = m.customer_id
