-- Silver order lines: the latest landed row per (order id, untrimmed product name),
-- typed and trimmed. Rows without an order id are left out.
SELECT
    ma_don_hang AS order_id,
    trim(ten_san_pham, ' ') AS product_name,
    ten_san_pham AS raw_product_name,
    CASE WHEN regexp_matches(ngay_dat_hang, '^\d{1,2}/\d{1,2}/\d{4}')
         THEN strptime(ngay_dat_hang, '%m/%d/%Y %H:%M')
         ELSE CAST(ngay_dat_hang AS TIMESTAMP) END AS order_date,
    coalesce(CAST(tong_gia_tri_don_hang_vnd AS DECIMAL(18, 2)), 0) AS order_total_vnd,
    coalesce(CAST(so_luong AS INTEGER), 1) AS quantity,
    coalesce(nullif(trim(nguoi_mua, ' '), ''),
             'phone_' || nullif(trim(so_dien_thoai, ' '), ''),
             'guest_' || ma_don_hang) AS buyer_username,
    trim(trang_thai_don_hang, ' ') AS order_status,
    coalesce(CAST(tong_gia_ban_san_pham AS DECIMAL(18, 2)), 0) AS total_product_price,
    CASE WHEN regexp_matches(thoi_gian_giao_hang, '^\d{1,2}/\d{1,2}/\d{4}')
         THEN strptime(thoi_gian_giao_hang, '%m/%d/%Y %H:%M')
         ELSE CAST(thoi_gian_giao_hang AS TIMESTAMP) END AS actual_delivery_date,
    coalesce(CAST(tong_so_tien_nguoi_mua_thanh_toan AS DECIMAL(18, 2)), 0)
      - coalesce(CAST(phi_co_dinh AS DECIMAL(18, 2)), 0)
      - coalesce(CAST(phi_dich_vu AS DECIMAL(18, 2)), 0)
      - coalesce(CAST(phi_thanh_toan AS DECIMAL(18, 2)), 0) AS net_revenue,
    coalesce(CAST(tong_so_tien_duoc_nguoi_ban_tro_gia AS DECIMAL(18, 2)), 0)
      + coalesce(CAST(giam_gia_tu_combo_shopee AS DECIMAL(18, 2)), 0)
      + coalesce(CAST(giam_gia_tu_combo_cua_shop AS DECIMAL(18, 2)), 0)
      + coalesce(CAST(so_tien_duoc_giam_khi_thanh_toan_bang_the_ghi_no AS DECIMAL(18, 2)), 0)
      + coalesce(CAST(trade_in_discount AS DECIMAL(18, 2)), 0)
      + coalesce(CAST(hoan_xu AS DECIMAL(18, 2)), 0) AS total_discount,
    coalesce(CAST(phi_van_chuyen_ma_nguoi_mua_tra AS DECIMAL(18, 2)), 0) AS shipping_fee_paid,
    coalesce(CAST(phi_co_dinh AS DECIMAL(18, 2)), 0) AS fixed_fee,
    coalesce(CAST(phi_dich_vu AS DECIMAL(18, 2)), 0) AS service_fee,
    coalesce(CAST(phi_thanh_toan AS DECIMAL(18, 2)), 0) AS payment_fee,
    coalesce(trim(trang_thai_tra_hang_hoan_tien, ' ') <> '', false) AS is_returned,
    coalesce(CAST(gia_goc AS DECIMAL(18, 2)), 0) AS original_price,
    coalesce(CAST(gia_uu_dai AS DECIMAL(18, 2)), 0) AS discount_price,
    trim(don_vi_van_chuyen, ' ') AS shipping_carrier,
    trim(phuong_thuc_thanh_toan, ' ') AS payment_method,
    CASE WHEN regexp_matches(ngay_giao_hang_du_kien, '^\d{1,2}/\d{1,2}/\d{4}')
         THEN strptime(ngay_giao_hang_du_kien, '%m/%d/%Y %H:%M')
         ELSE CAST(ngay_giao_hang_du_kien AS TIMESTAMP) END AS expected_delivery_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                 ORDER BY loaded_at DESC, source_file DESC, source_row ASC) AS rn
    FROM export_rows
    WHERE ma_don_hang IS NOT NULL
) AS ranked
WHERE rn = 1
