-- Non-NULL, non-blank and distinct counts of eight key export columns.
WITH pairs AS (
    SELECT * FROM (UNPIVOT (SELECT loai_don_hang AS order_type, trang_thai_tra_hang_hoan_tien AS return_status,
                                   ten_san_pham AS product_name, nguoi_mua AS buyer_username,
                                   ma_don_hang AS order_id, tong_gia_tri_don_hang_vnd AS order_total,
                                   so_luong AS quantity, tong_gia_ban_san_pham AS total_product_price,
                                   row_number() OVER () AS rid
                            FROM export_rows)
                   ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE value)
)
SELECT column_name,
       (SELECT count(*) FROM export_rows) AS row_count,
       count(value) AS non_null_count,
       count(*) FILTER (WHERE trim(regexp_replace(value, '[\s\pZ]+', ' ', 'g'), ' ') <> '') AS non_empty_count,
       count(DISTINCT value) AS distinct_count
FROM pairs GROUP BY column_name
