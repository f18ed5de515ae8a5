WITH d AS (
  SELECT c.customer_state, date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 AS days,
         date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS past
  FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT customer_state, count(*) AS orders, avg(days) AS avg_days, quantile_disc(days, 0.9) AS p90_days,
       avg(past) AS avg_days_past_estimate, avg(CASE WHEN past > 0 THEN 1.0 WHEN past IS NOT NULL THEN 0.0 END) AS late_share
FROM d GROUP BY customer_state
