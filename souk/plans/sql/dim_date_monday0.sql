WITH days AS (
    SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d
    FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT d AS full_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, dayname(d) AS weekday_name
FROM days
