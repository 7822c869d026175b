-- Share of orders paid cash on delivery versus online per customer region.
WITH per_order AS (
    SELECT region, order_id, bool_or(coalesce(payment_group = 'COD', false)) AS cod,
           bool_or(coalesce(payment_group IS NOT NULL AND payment_group <> 'COD', false)) AS online
    FROM fact_lines GROUP BY region, order_id
)
SELECT region, count(*) AS orders, count(*) FILTER (WHERE cod) AS cod_orders,
       count(*) FILTER (WHERE online) AS online_orders,
       CAST(floor((20000 * count(*) FILTER (WHERE cod) / count(*) + 1) / 2) / 100 AS DECIMAL(18, 2)) AS cod_share_pct
FROM per_order GROUP BY region
