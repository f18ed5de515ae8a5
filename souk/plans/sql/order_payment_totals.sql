SELECT order_id, SUM(payment_value) AS payment_value FROM order_payments GROUP BY order_id
