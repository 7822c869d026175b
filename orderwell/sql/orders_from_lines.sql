-- One row per order of the order lines: buyer and time of its earliest line, order-level
-- amounts, line and unit counts and status flags.
WITH lines AS (
    SELECT l.*,
           coalesce(CAST(x.tong_so_tien_nguoi_mua_thanh_toan AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_co_dinh AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_dich_vu AS DECIMAL(18, 2)), 0)
             - coalesce(CAST(x.phi_thanh_toan AS DECIMAL(18, 2)), 0) AS net_revenue,
           coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_completed'), false)
             AS is_completed,
           coalesce(l.order_status IN (SELECT pattern FROM rule_terms WHERE rule_set = 'order_cancelled'), false)
             AS is_cancelled,
           coalesce(trim(x.trang_thai_tra_hang_hoan_tien, ' ') <> '', false) AS is_returned
    FROM silver_lines AS l
    JOIN (SELECT *, row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                       ORDER BY loaded_at DESC, source_file DESC, source_row ASC) AS rn
          FROM export_rows WHERE ma_don_hang IS NOT NULL) AS x
      ON x.rn = 1 AND x.ma_don_hang = l.order_id AND x.ten_san_pham IS NOT DISTINCT FROM l.raw_product_name
)
SELECT order_id,
       arg_min(buyer_username, (order_date IS NULL, order_date, buyer_username IS NULL, buyer_username)) AS buyer_username,
       min(order_date) AS order_time,
       CAST(max(order_total_vnd) AS DECIMAL(18, 2)) AS order_total,
       CAST(max(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
       count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       bool_or(is_completed) AS is_completed,
       bool_or(is_cancelled) AS is_cancelled,
       bool_or(is_returned) AS is_returned
FROM lines
GROUP BY order_id
