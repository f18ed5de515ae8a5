SELECT order_id, COUNT(order_item_id) AS item_count,
       COALESCE(SUM(price), 0) AS total_price, COALESCE(SUM(freight_value), 0) AS total_freight
FROM order_items GROUP BY order_id
