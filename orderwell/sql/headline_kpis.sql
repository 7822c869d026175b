-- GMV, net revenue, AOV, orders, customers, completion and return rates at order grain.
WITH lines AS (
    SELECT l.order_id, l.order_total_vnd, l.buyer_username,
           coalesce(CAST(x.tong_so_tien_nguoi_mua_thanh_toan AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_co_dinh AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_dich_vu AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_thanh_toan AS DECIMAL(18, 2)), 0) AS net_revenue,
           coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_completed'), false)
             AS is_completed,
           coalesce(trim(x.trang_thai_tra_hang_hoan_tien, ' ') <> '', false) AS is_returned
    FROM silver_lines AS l
    JOIN (SELECT *, row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                       ORDER BY loaded_at DESC, source_file DESC, source_row ASC) AS rn
          FROM export_rows WHERE ma_don_hang IS NOT NULL) AS x
      ON x.rn = 1 AND x.ma_don_hang = l.order_id AND x.ten_san_pham IS NOT DISTINCT FROM l.raw_product_name
), orders AS (
    SELECT order_id, max(order_total_vnd) AS total, max(net_revenue) AS net,
           bool_or(is_completed) AS completed, bool_or(is_returned) AS returned
    FROM lines GROUP BY order_id
)
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28, 2)) AS gmv,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28, 2)) AS net_revenue,
       CASE WHEN count(*) > 0 THEN CAST(sum(total) AS DOUBLE) / count(*) END AS aov,
       count(*) AS orders,
       (SELECT count(DISTINCT buyer_username) FROM lines) AS customers,
       CAST(CASE WHEN count(*) > 0 THEN floor((20000 * count(*) FILTER (WHERE completed) / count(*) + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS completion_rate_pct,
       CAST(CASE WHEN count(*) > 0 THEN floor((20000 * count(*) FILTER (WHERE returned) / count(*) + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS return_rate_pct
FROM orders
