WITH dim_customers AS (
    SELECT DISTINCT customer_id, customer_city, customer_state FROM customers
), dim_products AS (
    SELECT DISTINCT p.product_id, n.product_category_name_english AS category_name,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM products p
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
), dim_sellers AS (
    SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers
), payments AS (
    SELECT order_id, SUM(payment_value) AS payment_value FROM order_payments GROUP BY order_id
), reviews AS (
    SELECT order_id, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
), base AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
           CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
           i.price, i.freight_value, pay.payment_value, r.review_score
    FROM order_items i
    JOIN market_orders o ON i.order_id = o.order_id
    LEFT JOIN payments pay ON i.order_id = pay.order_id
    LEFT JOIN reviews r ON i.order_id = r.order_id
), kc AS (
    SELECT ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS customer_key,
           customer_id FROM dim_customers
), kp AS (
    SELECT ROW_NUMBER() OVER (ORDER BY product_id NULLS FIRST, category_name NULLS FIRST, product_weight_g NULLS FIRST, product_length_cm NULLS FIRST, product_height_cm NULLS FIRST, product_width_cm NULLS FIRST) AS product_key,
           product_id FROM dim_products
), ks AS (
    SELECT ROW_NUMBER() OVER (ORDER BY seller_id NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST) AS seller_key,
           seller_id FROM dim_sellers
)
SELECT b.order_id, b.order_item_id, kc.customer_key, kp.product_key, ks.seller_key, b.date_key,
       b.price, b.freight_value, b.payment_value, b.review_score
FROM base b
JOIN kc ON b.customer_id = kc.customer_id
JOIN kp ON b.product_id = kp.product_id
JOIN ks ON b.seller_id = ks.seller_id
