WITH r AS (
  SELECT review_score, date_diff('microsecond', review_creation_date, review_answer_timestamp) / 86400000000.0 AS days FROM order_reviews)
SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE days IS NULL) AS unanswered,
       avg(days) AS avg_days, quantile_disc(days, 0.9) AS p90_days, max(days) AS max_days
FROM r GROUP BY review_score
