-- The ten most frequent order types, return statuses (NULL counted) and product names.
WITH counts AS (
    SELECT 'order_type' AS column_name, loai_don_hang AS value, count(*) AS count FROM export_rows GROUP BY 2
    UNION ALL
    SELECT 'return_status', trang_thai_tra_hang_hoan_tien, count(*) FROM export_rows GROUP BY 2
    UNION ALL
    SELECT 'product_name', ten_san_pham, count(*) FROM export_rows WHERE ten_san_pham IS NOT NULL GROUP BY 2
), ranked AS (
    SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name
                                                ORDER BY count DESC, value ASC NULLS FIRST) AS INTEGER) AS rank,
           value, CAST(count AS BIGINT) AS count
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
