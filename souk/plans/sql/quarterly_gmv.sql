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
), sales AS (
    SELECT i.order_id, i.order_item_id, i.price, i.freight_value, o.customer_id,
           c.customer_city, c.customer_state, i.product_id, p.category_name,
           i.seller_id, s.seller_city, s.seller_state,
           CAST(o.order_purchase_timestamp AS DATE) AS full_date, r.review_score
    FROM order_items i
    JOIN market_orders o ON i.order_id = o.order_id
    JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN dim_products p ON i.product_id = p.product_id
    JOIN dim_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN reviews r ON i.order_id = r.order_id
), quarterly AS (
    SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
           COUNT(DISTINCT order_id) AS total_orders, SUM(price) AS gmv
    FROM sales WHERE full_date IS NOT NULL GROUP BY 1, 2
), lagged AS (
    SELECT *, LAG(gmv) OVER (ORDER BY year, quarter) AS prev FROM quarterly
)
SELECT year, quarter, total_orders, CAST(gmv AS DOUBLE) AS gmv, CAST(sign((CAST((gmv - prev) * 100 AS HUGEINT) * 1000)) * ((2 * abs((CAST((gmv - prev) * 100 AS HUGEINT) * 1000)) + CAST(prev * 100 AS HUGEINT)) // NULLIF(2 * CAST(prev * 100 AS HUGEINT), 0)) AS DOUBLE) / 10 AS qoq_growth_pct
FROM lagged ORDER BY year, quarter
