-- Per buying customer from the fact lines: counts, line-grain spend, tenure, variety,
-- preferences, quintiles over buyers only, lifecycle, tier and return rate.
WITH run AS (SELECT CAST(max(full_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM silver_dates),
pref AS (
    SELECT buyer_username,
           (SELECT carrier_group FROM fact_lines AS x WHERE x.buyer_username = b.buyer_username
              AND carrier_group IS NOT NULL GROUP BY carrier_group ORDER BY count(*) DESC, carrier_group LIMIT 1)
             AS preferred_carrier,
           (SELECT payment_group FROM fact_lines AS x WHERE x.buyer_username = b.buyer_username
              AND payment_group IS NOT NULL GROUP BY payment_group ORDER BY count(*) DESC, payment_group LIMIT 1)
             AS preferred_payment
    FROM (SELECT DISTINCT buyer_username FROM fact_lines) AS b
), agg AS (
    SELECT f.buyer_username, max(customer_id) AS customer_id, max(region) AS region,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders,
           count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
           CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
           CAST(sum(order_total_vnd) AS DECIMAL(18, 2)) AS total_spent,
           CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS total_net_revenue,
           CAST(sum(order_total_vnd) AS DOUBLE) / count(*) AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT product_name) AS unique_products_ordered,
           count(DISTINCT main_category) AS unique_categories
    FROM fact_lines AS f WHERE f.buyer_username IS NOT NULL GROUP BY f.buyer_username
), timed AS (
    SELECT a.*, CAST(datediff('day', CAST(last_order_date AS DATE), run.as_of) AS INTEGER) AS days_since_last_order,
           CAST(datediff('day', CAST(first_order_date AS DATE), run.as_of) AS INTEGER) AS customer_tenure_days
    FROM agg AS a, run
), scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY days_since_last_order DESC NULLS LAST, buyer_username) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY total_orders, buyer_username) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY total_spent, buyer_username) AS INTEGER) AS m_score
    FROM timed WHERE total_orders > 0
)
SELECT s.buyer_username, customer_id, region, total_orders, completed_orders, returned_orders,
       total_items_purchased, total_spent, total_net_revenue, avg_order_value, first_order_date, last_order_date,
       days_since_last_order, customer_tenure_days,
       CAST(CASE WHEN customer_tenure_days > 30
                 THEN round(CAST(total_orders * 30 AS DECIMAL(38, 20)) / customer_tenure_days, 2)
                 ELSE total_orders END AS DECIMAL(18, 2)) AS orders_per_month,
       unique_products_ordered, unique_categories, p.preferred_carrier, p.preferred_payment,
       r_score, f_score, m_score, r_score * 100 + f_score * 10 + m_score AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'Hibernating'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Other' END AS customer_segment,
       CASE WHEN total_orders = 1 THEN 'New' WHEN total_orders BETWEEN 2 AND 3 THEN 'Returning'
            WHEN total_orders BETWEEN 4 AND 10 THEN 'Regular' WHEN total_orders > 10 THEN 'VIP' END
         AS customer_lifecycle,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'customer_value_tier'
          AND ((r.match_kind = 'at_least' AND s.total_spent >= r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS customer_value_tier,
       CAST(floor((20000 * returned_orders / total_orders + 1) / 2) / 100 AS DECIMAL(18, 2)) AS return_rate_pct
FROM scored AS s LEFT JOIN pref AS p ON s.buyer_username = p.buyer_username
