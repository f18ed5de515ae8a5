SELECT order_id, order_status, order_purchase_timestamp FROM market_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
