WITH totals AS (
    SELECT order_id, COUNT(order_item_id) AS item_count,
           COALESCE(SUM(price), 0) AS total_price, COALESCE(SUM(freight_value), 0) AS total_freight
    FROM order_items GROUP BY order_id
), order_events AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           t.item_count, t.total_price, t.total_freight
    FROM market_orders o JOIN totals t ON o.order_id = t.order_id
    WHERE o.customer_id IS NOT NULL AND o.order_status IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL
), monthly AS (
    SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS month, COUNT(*) AS orders,
           COUNT(*) FILTER (WHERE total_price >= 500.00) AS high_value, SUM(total_price) AS gmv
    FROM order_events GROUP BY 1, 2
)
SELECT year, month, orders, high_value, CAST((2 * CAST(high_value AS HUGEINT) * 1000 + orders) // NULLIF(2 * orders, 0) AS DOUBLE) / 10 AS high_value_pct,
       CAST(gmv AS DOUBLE) AS gmv
FROM monthly ORDER BY year, month
