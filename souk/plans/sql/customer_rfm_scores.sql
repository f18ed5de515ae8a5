WITH accounts AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customers
), totals AS (
    SELECT order_id, coalesce(sum(price), 0) AS total_price FROM order_items GROUP BY order_id
), persons AS (
    SELECT customer_unique_id,
           date_diff('day', max(order_purchase_timestamp)::DATE,
                     (SELECT max(order_purchase_timestamp)::DATE FROM market_orders))::INT AS recency_days,
           count(*) AS orders, sum(coalesce(total_price, 0))::DECIMAL(18, 2) AS spent
    FROM market_orders JOIN accounts USING (customer_id) LEFT JOIN totals USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, orders, spent,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM persons
