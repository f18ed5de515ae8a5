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
), days AS (
    SELECT full_date, CAST(COALESCE(SUM(price), 0) * 100 AS BIGINT) AS cents FROM sales WHERE full_date IS NOT NULL GROUP BY full_date
), calendar AS (
    SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS full_date FROM days
), filled AS (
    SELECT full_date, COALESCE(cents, 0) AS cents FROM calendar LEFT JOIN days USING (full_date)
), past AS (
    SELECT *, list(cents) OVER (ORDER BY full_date ROWS BETWEEN 35 PRECEDING AND 1 PRECEDING) AS before FROM filled
), usual AS (
    SELECT full_date, cents, before, CASE WHEN len(before) = 35 THEN list_median(before) END AS usual FROM past
), spreads AS (
    SELECT *, CASE WHEN usual IS NOT NULL THEN list_median(list_transform(before, lambda x: abs(x - usual))) END AS spread FROM usual
)
SELECT full_date, cents / 100 AS gmv, usual / 100 AS usual_gmv, spread / 100 AS spread,
       CASE WHEN spread IS NULL OR spread = 0 THEN NULL WHEN cents > usual + 6 * spread THEN 'high'
            WHEN cents < usual - 6 * spread THEN 'low' ELSE 'normal' END AS verdict
FROM spreads
