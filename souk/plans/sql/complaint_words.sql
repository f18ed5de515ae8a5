WITH r AS (
  SELECT review_score <= 2 AS low, list_distinct(list_concat(
           regexp_extract_all(lower(nfc_normalize(COALESCE(review_comment_title, ''))), '\p{L}[\p{L}\p{M}]*'),
           regexp_extract_all(lower(nfc_normalize(COALESCE(review_comment_message, ''))), '\p{L}[\p{L}\p{M}]*'))) AS words
  FROM order_reviews WHERE review_score IS NOT NULL
), t AS (
  SELECT CAST(count(*) FILTER (WHERE low) AS DOUBLE) AS l, CAST(count(*) FILTER (WHERE NOT low) AS DOUBLE) AS o FROM r WHERE len(words) > 0
), w AS (
  SELECT word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS other_reviews
  FROM (SELECT low, unnest(words) AS word FROM r) GROUP BY word)
SELECT word, low_reviews, other_reviews,
       (low_reviews * o - other_reviews * l) * sqrt((l + o) / NULLIF(l * o * (low_reviews + other_reviews) * (l + o - low_reviews - other_reviews), 0)) AS contrast
FROM w, t
