-- One row per trimmed payment method of the silver lines, with group, type and digital flag.
WITH methods AS (
    SELECT DISTINCT trim(phuong_thuc_thanh_toan, ' ') AS payment_method
    FROM (SELECT *, row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                       ORDER BY loaded_at DESC, source_file DESC, source_row ASC) AS rn
          FROM export_rows WHERE ma_don_hang IS NOT NULL) AS x
    WHERE rn = 1 AND phuong_thuc_thanh_toan IS NOT NULL
), labelled AS (
    SELECT payment_method,
           coalesce((SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'payment_group'
                       AND contains(lower(m.payment_method), lower(r.pattern)) ORDER BY r.priority LIMIT 1),
                    'Other') AS payment_group,
           coalesce((SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'payment_type'
                       AND contains(lower(m.payment_method), lower(r.pattern)) ORDER BY r.priority LIMIT 1),
                    'Other') AS payment_type
    FROM methods AS m
)
SELECT CAST(row_number() OVER (ORDER BY payment_method) AS BIGINT) AS payment_method_id,
       payment_method, payment_group, payment_type,
       payment_group <> 'COD' AS is_digital_payment,
       md5(payment_method) AS payment_key
FROM labelled
