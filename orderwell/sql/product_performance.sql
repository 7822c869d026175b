-- Per sold product name from the fact lines: orders, buyers, units, revenue as the
-- line-grain sum of order totals, pricing, velocity, top region, sale-event share, tiers.
WITH run AS (SELECT CAST(max(full_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM silver_dates),
top AS (
    SELECT product_name,
           (SELECT region FROM fact_lines AS x WHERE x.product_name = p.product_name AND region IS NOT NULL
            GROUP BY region ORDER BY count(*) DESC, region LIMIT 1) AS top_region
    FROM (SELECT DISTINCT product_name FROM fact_lines WHERE product_name IS NOT NULL) AS p
), agg AS (
    SELECT f.product_name, max(product_id) AS product_id, max(main_category) AS main_category,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (WHERE is_completed) AS completed_orders,
           count(DISTINCT order_id) FILTER (WHERE is_returned) AS returned_orders,
           count(DISTINCT buyer_username) AS unique_customers,
           count(DISTINCT buyer_username) FILTER (WHERE new_vs_repeat = 'New') AS new_customers,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           avg(CAST(quantity AS DOUBLE)) AS avg_quantity_per_order,
           CAST(sum(order_total_vnd) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS total_net_revenue,
           CAST(sum(order_total_vnd) AS DOUBLE) / count(*) AS avg_order_value,
           CAST(sum(original_price) AS DOUBLE) / count(*) AS avg_original_price,
           CAST(sum(discount_price) AS DOUBLE) / count(*) AS avg_discount_price,
           sum(original_price) AS sum_list, sum(discount_price) AS sum_sale,
           CAST(sum(total_discount) AS DECIMAL(18, 2)) AS total_discount_given,
           min(order_date) AS first_sold_date, max(order_date) AS last_sold_date,
           count(DISTINCT order_id) FILTER (WHERE is_double_day_sale) AS sale_event_orders
    FROM fact_lines AS f WHERE f.product_name IS NOT NULL GROUP BY f.product_name
), timed AS (
    SELECT a.*, CAST(datediff('day', CAST(last_sold_date AS DATE), run.as_of) AS INTEGER) AS days_since_last_sale,
           CAST(datediff('day', CAST(first_sold_date AS DATE), CAST(last_sold_date AS DATE)) AS INTEGER)
             AS selling_period_days
    FROM agg AS a, run
)
SELECT t.product_name, product_id, main_category, total_orders, completed_orders, returned_orders,
       unique_customers, new_customers, total_quantity_sold, avg_quantity_per_order, total_revenue,
       total_net_revenue, avg_order_value, avg_original_price, avg_discount_price, total_discount_given,
       CAST(CASE WHEN sum_list > 0 THEN round((1 - CAST(sum_sale AS DECIMAL(38, 20)) / sum_list) * 100, 2)
                 ELSE 0 END AS DECIMAL(18, 2)) AS avg_discount_pct,
       first_sold_date, last_sold_date, days_since_last_sale, selling_period_days,
       CAST(CASE WHEN selling_period_days > 0
                 THEN round(CAST(total_quantity_sold AS DECIMAL(38, 20)) / (selling_period_days + 1), 2)
                 ELSE total_quantity_sold END AS DECIMAL(18, 2)) AS daily_sales_velocity,
       top.top_region, sale_event_orders,
       CAST(floor((20000 * sale_event_orders / total_orders + 1) / 2) / 100 AS DECIMAL(18, 2)) AS sale_event_order_pct,
       CAST(floor((20000 * returned_orders / total_orders + 1) / 2) / 100 AS DECIMAL(18, 2)) AS return_rate_pct,
       CAST(CASE WHEN unique_customers > 0 THEN floor((20000 * new_customers / unique_customers + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS new_customer_pct,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'product_tier_mart'
          AND ((r.match_kind = 'at_least' AND t.total_revenue >= r.threshold)
               OR (r.match_kind = 'above' AND t.total_revenue > r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS product_tier,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'velocity_band'
          AND ((r.match_kind = 'at_least' AND t.total_quantity_sold >= r.threshold)
               OR (r.match_kind = 'above' AND t.total_quantity_sold > r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS sales_velocity_category
FROM timed AS t LEFT JOIN top ON t.product_name = top.product_name
