WITH items AS (
    SELECT order_id, COUNT(*) AS n, SUM(price) AS gmv FROM order_items GROUP BY order_id
)
SELECT o.order_status, COUNT(*) AS orders, COUNT(i.order_id) AS orders_with_items,
       CAST(COALESCE(SUM(i.n), 0) AS BIGINT) AS items, CAST(COALESCE(SUM(i.gmv), 0) AS DOUBLE) AS gmv
FROM market_orders o LEFT JOIN items i ON o.order_id = i.order_id
GROUP BY o.order_status
