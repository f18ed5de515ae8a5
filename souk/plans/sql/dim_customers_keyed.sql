WITH dim_customers AS (
    SELECT DISTINCT customer_id, customer_city, customer_state FROM customers
), dim_products AS (
    SELECT DISTINCT p.product_id, n.product_category_name_english AS category_name,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM products p
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
), dim_sellers AS (
    SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers
)
SELECT ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS customer_key, customer_id, customer_city, customer_state
FROM dim_customers
