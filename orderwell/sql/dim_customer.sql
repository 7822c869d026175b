-- Every silver customer with order-grain spend, recency, RFM quintiles, segment,
-- lifecycle and value tier, as of the day after the newest order day.
WITH run AS (SELECT CAST(max(full_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM silver_dates),
orders AS (
    SELECT buyer_username, order_id, max(order_total_vnd) AS total, max(order_date) AS t
    FROM silver_lines GROUP BY 1, 2
), stats AS (
    SELECT buyer_username, count(*) AS n, CAST(sum(total) AS DECIMAL(18, 2)) AS spent,
           CAST(sum(total) AS DOUBLE) / count(*) AS aov, min(t) AS first_t, max(t) AS last_t
    FROM orders GROUP BY 1
), joined AS (
    SELECT c.*, coalesce(s.n, 0) AS total_orders, coalesce(s.spent, 0) AS total_spent,
           coalesce(s.aov, 0) AS avg_order_value, s.first_t AS first_order_date, s.last_t AS last_order_date,
           CAST(coalesce(datediff('day', CAST(s.last_t AS DATE), run.as_of), 999) AS INTEGER) AS days_since_last_order
    FROM silver_customers AS c LEFT JOIN stats AS s ON c.buyer_username = s.buyer_username, run
), scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY days_since_last_order DESC, buyer_username ASC NULLS LAST) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY total_orders ASC, buyer_username ASC NULLS LAST) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY total_spent ASC, buyer_username ASC NULLS LAST) AS INTEGER) AS m_score
    FROM joined
)
SELECT customer_id, raw_buyer_username, buyer_username, is_guest_customer, recipient_name, phone_number,
       province, district, ward, shipping_address, country, region, customer_key, total_orders, total_spent,
       avg_order_value, first_order_date, last_order_date, days_since_last_order, r_score, f_score, m_score,
       r_score * 100 + f_score * 10 + m_score AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Potential Loyalists'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'Hibernating'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
            ELSE 'Other' END AS customer_segment,
       CASE WHEN total_orders = 1 THEN 'New' WHEN total_orders BETWEEN 2 AND 3 THEN 'Returning'
            WHEN total_orders BETWEEN 4 AND 10 THEN 'Regular' WHEN total_orders > 10 THEN 'VIP'
            ELSE 'Prospect' END AS customer_lifecycle,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'customer_value_tier'
          AND ((r.match_kind = 'at_least' AND s.total_spent >= r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS customer_value_tier
FROM scored AS s
