-- GMV counting each order's total once (its maximum over lines), orders, AOV, lines.
WITH per_order AS (
    SELECT order_id, max(order_total_vnd) AS total, count(*) AS n
    FROM silver_lines
    GROUP BY order_id
)
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS gmv,
       count(*) AS orders,
       CASE WHEN count(*) > 0 THEN CAST(sum(total) AS DOUBLE) / count(*) END AS aov,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM per_order
