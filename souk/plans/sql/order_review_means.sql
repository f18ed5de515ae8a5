SELECT order_id, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
