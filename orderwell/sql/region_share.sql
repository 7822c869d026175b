-- Customers with orders per region and their share of all such customers.
WITH per_region AS (SELECT region, count(*) AS customers FROM dim_customer WHERE total_orders > 0 GROUP BY region)
SELECT region, customers,
       CAST(floor((20000 * customers / sum(customers) OVER () + 1) / 2) / 100 AS DECIMAL(18, 2)) AS share_pct
FROM per_region
