WITH items AS (
    SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS item_total
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY order_id
)
SELECT o.order_id, i.item_total, p.paid, p.paid - i.item_total AS gap
FROM market_orders o JOIN items i ON o.order_id = i.order_id
LEFT JOIN paid p ON o.order_id = p.order_id
