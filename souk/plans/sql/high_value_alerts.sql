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
)
SELECT substr(order_id, 1, 8) AS order_id_prefix, order_id, CAST(total_price AS DOUBLE) AS total_price,
       item_count
FROM order_events WHERE total_price >= 500.00
