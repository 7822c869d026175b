-- Line revenue per product category, its share of all revenue and its rank.
WITH per_cat AS (
    SELECT main_category, CAST(coalesce(sum(total_product_price), 0) AS DECIMAL(28, 2)) AS revenue
    FROM fact_lines GROUP BY main_category
)
SELECT main_category, revenue,
       CAST(CASE WHEN sum(revenue) OVER () > 0
                 THEN round(CAST(revenue AS DECIMAL(38, 10)) * 100 / sum(revenue) OVER (), 2) ELSE 0 END
            AS DECIMAL(18, 2)) AS share_pct,
       CAST(row_number() OVER (ORDER BY revenue DESC, main_category ASC NULLS LAST) AS INTEGER) AS rank
FROM per_cat
