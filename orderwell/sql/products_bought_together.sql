-- Pairs of products in one order, with how often either is bought.
WITH bought AS (
    SELECT DISTINCT order_id, product_name FROM silver_lines WHERE product_name IS NOT NULL
), sold AS (
    SELECT product_name, count(*) AS orders FROM bought GROUP BY 1
), pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together
    FROM bought AS a JOIN bought AS b ON a.order_id = b.order_id AND a.product_name < b.product_name
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together / x.orders AS confidence_a_to_b, orders_together / y.orders AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought) / (x.orders * y.orders) AS lift
FROM pairs JOIN sold AS x ON x.product_name = product_a JOIN sold AS y ON y.product_name = product_b
