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
), running AS (
    SELECT ROW_NUMBER() OVER w AS p, SUM(total_price) OVER w AS gmv,
           SUM(CASE WHEN total_price >= 500.00 THEN 1 ELSE 0 END) OVER w AS high
    FROM order_events
    WINDOW w AS (ORDER BY order_purchase_timestamp, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT p AS total_orders, CAST(gmv AS DOUBLE) AS total_gmv, CAST((2 * CAST(gmv * 100 AS HUGEINT) + p) // NULLIF(2 * p, 0) AS DOUBLE) / 100 AS avg_order_value,
       CAST(high AS BIGINT) AS high_value
FROM running WHERE p % 1000 = 0 ORDER BY p
