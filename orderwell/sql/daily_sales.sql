-- Per order day: distinct order, buyer and product counts, line-grain sums and means,
-- tier counts and rates; lines without an order time form one row with a NULL day.
WITH firsts AS (
    SELECT order_id, min(order_date) AS order_date,
           arg_min(buyer_username, (order_date IS NULL, order_date, buyer_username IS NULL, buyer_username))
             AS buyer_username
    FROM silver_lines GROUP BY order_id
), seq AS (
    SELECT order_id, row_number() OVER (PARTITION BY buyer_username ORDER BY order_date ASC NULLS LAST, order_id)
             AS s
    FROM firsts
), f AS (
    SELECT l.*, CAST(l.order_date AS DATE) AS day,
           CASE WHEN q.s = 1 THEN 'New' ELSE 'Repeat' END AS new_vs_repeat,
           (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'order_value_tier'
              AND ((r.match_kind = 'at_least' AND l.order_total_vnd >= r.threshold) OR r.match_kind = 'otherwise')
            ORDER BY r.priority LIMIT 1) AS tier,
           coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_completed'), false)
             AS is_completed,
           coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_cancelled'), false)
             AS is_cancelled,
           CASE WHEN l.actual_delivery_date IS NOT NULL AND l.order_date IS NOT NULL
                THEN CAST(trunc((epoch(l.actual_delivery_date) - epoch(l.order_date)) / 86400) AS INTEGER) END
             AS delivery_days
    FROM silver_lines AS l LEFT JOIN seq AS q ON l.order_id = q.order_id
), per_day AS (
    SELECT f.day AS order_date, max(d.date_key) AS order_date_key, bool_or(d.is_double_day_sale) AS is_double_day_sale,
           max(d.sale_event_name) AS sale_event_name,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders,
           count(DISTINCT order_id) FILTER (WHERE is_cancelled) AS cancelled_orders,
           count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
           count(DISTINCT buyer_username) AS unique_customers,
           count(DISTINCT buyer_username) FILTER (WHERE new_vs_repeat = 'New') AS new_customers,
           count(DISTINCT buyer_username) FILTER (WHERE new_vs_repeat = 'Repeat') AS repeat_customers,
           count(DISTINCT product_name) AS unique_products,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(order_total_vnd) AS DECIMAL(18, 2)) AS gross_revenue,
           CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
           CAST(sum(total_discount) AS DECIMAL(18, 2)) AS total_discount,
           CAST(sum(shipping_fee_paid) AS DECIMAL(18, 2)) AS total_shipping,
           CAST(sum(fixed_fee) AS DECIMAL(18, 2)) AS total_fixed_fee,
           CAST(sum(service_fee) AS DECIMAL(18, 2)) AS total_service_fee,
           CAST(sum(payment_fee) AS DECIMAL(18, 2)) AS total_payment_fee,
           CAST(sum(order_total_vnd) AS DOUBLE) / count(*) AS avg_order_value,
           avg(CAST(quantity AS DOUBLE)) AS avg_items_per_order,
           avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days,
           count(DISTINCT order_id) FILTER (WHERE tier = 'Premium (1M+)') AS premium_orders,
           count(DISTINCT order_id) FILTER (WHERE tier = 'Micro (<100K)') AS micro_orders
    FROM f LEFT JOIN silver_dates AS d ON f.day = d.full_date
    GROUP BY f.day
)
SELECT *,
       CAST(CASE WHEN total_orders > 0 THEN floor((20000 * completed_orders / total_orders + 1) / 2) / 100 ELSE 0 END
            AS DECIMAL(18, 2)) AS completion_rate_pct,
       CAST(CASE WHEN total_orders > 0 THEN floor((20000 * cancelled_orders / total_orders + 1) / 2) / 100 ELSE 0 END
            AS DECIMAL(18, 2)) AS cancellation_rate_pct,
       CAST(CASE WHEN total_orders > 0 THEN floor((20000 * returned_orders / total_orders + 1) / 2) / 100 ELSE 0 END
            AS DECIMAL(18, 2)) AS return_rate_pct,
       CAST(CASE WHEN unique_customers > 0 THEN floor((20000 * new_customers / unique_customers + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS new_customer_rate_pct
FROM per_day
