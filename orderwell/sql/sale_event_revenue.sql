-- Orders, GMV and GMV per active day per double-day sale event and for ordinary days.
WITH orders AS (
    SELECT order_id, max(order_total_vnd) AS total, CAST(min(order_date) AS DATE) AS day
    FROM silver_lines GROUP BY order_id
), tagged AS (
    SELECT *, CASE WHEN month(day) <> day(day) THEN 'Regular Day'
                   WHEN month(day) = 1 THEN '1.1 New Year Sale'
                   WHEN month(day) = 6 THEN '6.6 Mid-Year Sale'
                   WHEN month(day) = 9 THEN '9.9 Super Shopping Day'
                   WHEN month(day) = 11 THEN '11.11 Singles Day'
                   WHEN month(day) = 12 THEN '12.12 Birthday Sale'
                   ELSE month(day) || '.' || month(day) || ' Sale' END AS sale_event_name
    FROM orders WHERE day IS NOT NULL
)
SELECT sale_event_name, count(*) AS orders, CAST(sum(total) AS DECIMAL(28, 2)) AS gmv,
       count(DISTINCT day) AS active_days,
       CAST(sum(total) AS DOUBLE) / count(DISTINCT day) AS gmv_per_active_day
FROM tagged GROUP BY sale_event_name
