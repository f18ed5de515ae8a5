WITH s AS (
  SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS at
  FROM order_items i JOIN market_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL
), r AS (
  SELECT s.seller_id, CAST(v.review_creation_date AS DATE) AS day, v.review_score AS score
  FROM s JOIN order_reviews v USING (order_id) WHERE v.review_score IS NOT NULL
), orders AS (
  SELECT a.order_id, a.seller_id, count(b.order_id) AS n FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.at < a.at GROUP BY ALL
), reviews AS (
  SELECT a.order_id, a.seller_id, count(r.score) AS n, avg(r.score) AS score
  FROM s a LEFT JOIN r ON a.seller_id = r.seller_id AND r.day < CAST(a.at AS DATE) GROUP BY ALL)
SELECT o.order_id, o.seller_id, o.n AS prior_orders, r.n AS prior_reviews, r.score AS prior_score
FROM orders o JOIN reviews r USING (order_id, seller_id)
