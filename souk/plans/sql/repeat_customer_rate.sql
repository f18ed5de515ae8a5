WITH f AS (
  SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first, count(*) AS n
  FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY c.customer_unique_id)
SELECT CAST(year(first) AS INT) AS year, CAST(month(first) AS INT) AS month, count(*) AS persons,
       count(*) FILTER (WHERE n > 1) AS repeat_persons, CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM f GROUP BY ALL
