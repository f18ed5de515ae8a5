WITH s AS (
  SELECT i.seller_id, count(*) AS items,
         count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_items
  FROM order_items i JOIN market_orders o USING (order_id)
  WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY i.seller_id)
SELECT seller_id, items, late_items, CAST(late_items AS DOUBLE) / items AS late_share,
       rank() OVER (ORDER BY CAST(late_items AS DOUBLE) / items DESC) AS lateness_rank
FROM s
