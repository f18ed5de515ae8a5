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
), t AS (
    SELECT COUNT(*) AS n, COALESCE(SUM(total_price), 0) AS gmv,
           COUNT(*) FILTER (WHERE total_price >= 500.00) AS high
    FROM order_events
)
SELECT n AS total_orders, CAST(gmv AS DOUBLE) AS total_gmv, CAST((2 * CAST(gmv * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_order_value,
       high AS high_value, CAST((2 * CAST(high AS HUGEINT) * 1000 + n) // NULLIF(2 * n, 0) AS DOUBLE) / 10 AS high_value_pct
FROM t
