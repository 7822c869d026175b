-- One row per trimmed carrier of the silver lines with its smallest shipping method.
WITH carriers AS (
    SELECT trim(don_vi_van_chuyen, ' ') AS shipping_carrier, min(trim(phuong_thuc_giao_hang, ' ')) AS shipping_method
    FROM (SELECT *, row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                       ORDER BY loaded_at DESC, source_file DESC, source_row ASC) AS rn
          FROM export_rows WHERE ma_don_hang IS NOT NULL) AS x
    WHERE rn = 1 AND don_vi_van_chuyen IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY shipping_carrier) AS BIGINT) AS shipping_id,
       shipping_carrier, shipping_method,
       coalesce((SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'carrier_group'
                   AND contains(lower(c.shipping_carrier), lower(r.pattern)) ORDER BY r.priority LIMIT 1),
                'Other') AS carrier_group,
       coalesce((SELECT r.label FROM rule_terms AS r WHERE r.rule_set = 'carrier_type'
                   AND contains(lower(c.shipping_carrier), lower(r.pattern)) ORDER BY r.priority LIMIT 1),
                'Third Party Logistics') AS carrier_type,
       md5(shipping_carrier) AS shipping_key
FROM carriers AS c
