SELECT 'customer' AS dimension, customer_id AS key_value, count(*) AS copies,
    count(DISTINCT (customer_id, customer_name, customer_gender, customer_city,
                    customer_signup_date)) AS variants
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*),
    count(DISTINCT (product_id, product_name, category, sub_category, price))
FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'store', store_id, count(*),
    count(DISTINCT (store_id, store_name, store_city, store_region))
FROM dim_store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
