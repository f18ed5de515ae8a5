WITH m AS (SELECT broker_time AS quiet_from, lead(broker_time) OVER (ORDER BY broker_time) AS quiet_until
           FROM order_messages WHERE broker_time IS NOT NULL)
SELECT quiet_from, quiet_until, date_diff('microsecond', quiet_from, quiet_until) // 1000000 AS quiet_seconds
FROM m WHERE quiet_until - quiet_from > INTERVAL 3 HOUR
