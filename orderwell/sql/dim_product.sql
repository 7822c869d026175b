-- Every silver product with line-grain sales of its trimmed name, discount, tier, band.
WITH stats AS (
    SELECT product_name, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS qty,
           CAST(sum(total_product_price) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(total_product_price) AS DOUBLE) / count(*) AS avg_line,
           min(order_date) AS first_sold, max(order_date) AS last_sold
    FROM silver_lines WHERE product_name IS NOT NULL GROUP BY product_name
), joined AS (
    SELECT p.*, coalesce(s.total_orders, 0) AS total_orders, coalesce(s.qty, 0) AS total_quantity_sold,
           coalesce(s.revenue, 0) AS total_revenue, coalesce(s.avg_line, 0) AS avg_line_revenue,
           s.first_sold AS first_sold_date, s.last_sold AS last_sold_date
    FROM silver_products AS p LEFT JOIN stats AS s ON p.product_name = s.product_name
)
SELECT product_id, product_name, product_sku, variant_name, variant_sku, main_category,
       original_price, discounted_price,
       CAST(CASE WHEN original_price > 0
                 THEN round((1 - CAST(discounted_price AS DECIMAL(38, 20)) / original_price) * 100, 2)
                 ELSE 0 END AS DECIMAL(18, 2)) AS discount_percentage,
       product_weight, product_key, total_orders, total_quantity_sold, total_revenue, avg_line_revenue,
       first_sold_date, last_sold_date,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'product_tier_dimension'
          AND ((r.match_kind = 'at_least' AND j.total_revenue >= r.threshold)
               OR (r.match_kind = 'above' AND j.total_revenue > r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS product_tier,
       (SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'velocity_band'
          AND ((r.match_kind = 'at_least' AND j.total_quantity_sold >= r.threshold)
               OR (r.match_kind = 'above' AND j.total_quantity_sold > r.threshold) OR r.match_kind = 'otherwise')
        ORDER BY r.priority LIMIT 1) AS sales_velocity
FROM joined AS j
