-- Order lines with the fact's looked-up attributes: customer id and region, product id
-- and category (lowest id per trimmed name), carrier and payment groups, sale-event
-- flag of the order day, the buyer's order sequence and status flags.
SELECT l.*, CAST(l.order_date AS DATE) AS day,
       c.customer_id, c.region,
       p.product_id, p.main_category,
       d.is_double_day_sale,
       CASE WHEN q.s = 1 THEN 'New' ELSE 'Repeat' END AS new_vs_repeat,
       coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_completed'), false)
         AS is_completed,
       sh.carrier_group, pm.payment_group
FROM silver_lines AS l
LEFT JOIN silver_customers AS c ON l.buyer_username = c.buyer_username
LEFT JOIN (SELECT product_name, arg_min(product_id, product_id) AS product_id,
                  arg_min(main_category, product_id) AS main_category
           FROM silver_products GROUP BY product_name) AS p ON l.product_name = p.product_name
LEFT JOIN silver_dates AS d ON CAST(l.order_date AS DATE) = d.full_date
LEFT JOIN dim_shipping AS sh ON l.shipping_carrier = sh.shipping_carrier
LEFT JOIN dim_payment AS pm ON l.payment_method = pm.payment_method
LEFT JOIN (SELECT order_id, row_number() OVER (PARTITION BY buyer_username
                                               ORDER BY order_date ASC NULLS LAST, order_id) AS s
           FROM (SELECT order_id, min(order_date) AS order_date,
                        arg_min(buyer_username, (order_date IS NULL, order_date, buyer_username IS NULL,
                                                 buyer_username)) AS buyer_username
                 FROM silver_lines GROUP BY order_id) AS o) AS q ON l.order_id = q.order_id
