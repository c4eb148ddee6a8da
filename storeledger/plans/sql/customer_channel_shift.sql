, months AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month,
        CASE count(DISTINCT store_id = 'ST-WEB-0001') WHEN 2 THEN 'both'
            ELSE CASE WHEN any_value(store_id = 'ST-WEB-0001') THEN 'online' ELSE 'physical' END
        END AS channel
    FROM stg_sales_transaction
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND store_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT n.month, p.channel AS from_channel, n.channel AS to_channel, count(*) AS customers
FROM months n JOIN months p ON p.customer_id = n.customer_id AND p.month = (
    SELECT max(e.month) FROM months e WHERE e.customer_id = n.customer_id AND e.month < n.month)
GROUP BY 1, 2, 3
