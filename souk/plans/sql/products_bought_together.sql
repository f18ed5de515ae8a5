WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IN (SELECT order_id FROM market_orders)
), popular AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (pa.orders::DOUBLE * pb.orders) AS lift
FROM pairs JOIN popular pa ON pa.product_id = product_a JOIN popular pb ON pb.product_id = product_b
