WITH p AS (
  SELECT CAST(year(o.order_purchase_timestamp) AS INT) AS year, CAST(month(o.order_purchase_timestamp) AS INT) AS month,
         p.payment_type, p.order_id, p.payment_value
  FROM order_payments p JOIN market_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL),
m AS (SELECT year, month, count(DISTINCT order_id) AS n, coalesce(sum(payment_value), 0) AS v FROM p GROUP BY year, month)
SELECT p.year, p.month, p.payment_type, count(DISTINCT p.order_id) AS orders,
       CAST(coalesce(sum(p.payment_value), 0) AS DECIMAL(18,2)) AS paid_value,
       CAST(coalesce(sum(p.payment_value), 0) AS DOUBLE) / nullif(CAST(any_value(m.v) AS DOUBLE), 0) AS value_share,
       CAST(count(DISTINCT p.order_id) AS DOUBLE) / any_value(m.n) AS order_share
FROM p JOIN m ON p.year = m.year AND p.month = m.month GROUP BY p.year, p.month, p.payment_type
