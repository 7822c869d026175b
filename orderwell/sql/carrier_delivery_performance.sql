-- Delivery speed and punctuality per carrier group.
WITH lines AS (
    SELECT carrier_group, order_id,
           CASE WHEN actual_delivery_date IS NULL OR expected_delivery_date IS NULL THEN 'Unknown'
                WHEN actual_delivery_date <= expected_delivery_date THEN 'On Time' ELSE 'Late' END AS status,
           CASE WHEN actual_delivery_date IS NOT NULL AND order_date IS NOT NULL
                THEN CAST(trunc((epoch(actual_delivery_date) - epoch(order_date)) / 86400) AS INTEGER) END AS days
    FROM fact_lines
), per_group AS (
    SELECT carrier_group, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (WHERE status = 'On Time') AS on_time_orders,
           count(DISTINCT order_id) FILTER (WHERE status = 'Late') AS late_orders,
           count(DISTINCT order_id) FILTER (WHERE status = 'Unknown') AS unknown_orders,
           avg(CAST(days AS DOUBLE)) AS avg_delivery_days
    FROM lines GROUP BY carrier_group
)
SELECT *, CAST(CASE WHEN on_time_orders + late_orders > 0
                    THEN floor((20000 * on_time_orders / (on_time_orders + late_orders) + 1) / 2) / 100
                    ELSE 0 END AS DECIMAL(18, 2)) AS on_time_pct
FROM per_group
