WITH o AS (
  SELECT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS day,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp) AS k
  FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
), w AS (
  SELECT a.day AS first, b.day AS again,
         date_diff('day', a.day, COALESCE(b.day, (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM market_orders))) AS days
  FROM o a LEFT JOIN o b ON a.person = b.person AND b.k = 2 WHERE a.k = 1
), r AS (
  SELECT d.days, (SELECT count(*) FROM w WHERE w.days >= d.days) AS at_risk, d.returned
  FROM (SELECT days, count(*) AS returned FROM w WHERE again IS NOT NULL GROUP BY days) d)
SELECT CAST(days AS INT) AS days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_waiting FROM r
