-- Versions of each order line's status, return and delivery over its loads.
WITH loads AS (
    SELECT ma_don_hang AS order_id, ten_san_pham AS product_name, loaded_at,
           trim(trang_thai_don_hang, ' ') AS order_status,
           trim(trang_thai_tra_hang_hoan_tien, ' ') AS return_status,
           CASE WHEN regexp_matches(thoi_gian_giao_hang, '^\d{1,2}/\d{1,2}/\d{4}')
                THEN strptime(thoi_gian_giao_hang, '%m/%d/%Y %H:%M')
                ELSE CAST(thoi_gian_giao_hang AS TIMESTAMP) END AS actual_delivery_date
    FROM export_rows WHERE ma_don_hang IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham, loaded_at
                               ORDER BY source_file DESC, source_row) = 1
), compared AS (
    SELECT *, row_number() OVER line AS place,
           lag(order_status) OVER line IS DISTINCT FROM order_status
           OR lag(return_status) OVER line IS DISTINCT FROM return_status
           OR lag(actual_delivery_date) OVER line IS DISTINCT FROM actual_delivery_date AS changed
    FROM loads WINDOW line AS (PARTITION BY order_id, product_name ORDER BY loaded_at)
)
SELECT order_id, product_name, row_number() OVER line AS version, order_status, return_status,
       actual_delivery_date, loaded_at AS valid_from, lead(loaded_at) OVER line AS valid_to,
       lead(loaded_at) OVER line IS NULL AS is_current
FROM compared WHERE changed OR place = 1
WINDOW line AS (PARTITION BY order_id, product_name ORDER BY loaded_at)
