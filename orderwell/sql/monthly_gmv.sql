-- Order-grain GMV per calendar month, its share of the year and the year's peak month.
WITH orders AS (
    SELECT order_id, max(order_total_vnd) AS total, min(order_date) AS order_time
    FROM silver_lines GROUP BY order_id
), months AS (
    SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
           count(*) AS orders, CAST(sum(total) AS DECIMAL(28, 2)) AS gmv
    FROM orders WHERE order_time IS NOT NULL GROUP BY 1, 2
)
SELECT year, month, orders, gmv,
       CAST(CASE WHEN sum(gmv) OVER (PARTITION BY year) > 0
                 THEN floor((gmv * 20000 / sum(gmv) OVER (PARTITION BY year) + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS share_of_year_pct,
       row_number() OVER (PARTITION BY year ORDER BY gmv DESC, month) = 1 AS is_peak_month
FROM months
