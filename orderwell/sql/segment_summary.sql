-- Customers, share and spend per RFM segment.
WITH per_segment AS (
    SELECT customer_segment, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spent
    FROM dim_customer GROUP BY customer_segment
)
SELECT customer_segment, customers,
       CAST(floor((20000 * customers / sum(customers) OVER () + 1) / 2) / 100 AS DECIMAL(18, 2)) AS share_pct,
       total_spent, CAST(total_spent AS DOUBLE) / customers AS avg_spent
FROM per_segment
