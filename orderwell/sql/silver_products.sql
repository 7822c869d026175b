-- One product per untrimmed name, from its row with the greatest list-price text (NULL
-- first; ties to the latest landed row), numbered by untrimmed name then variant.
WITH picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ten_san_pham
                                     ORDER BY gia_goc DESC NULLS FIRST, loaded_at DESC,
                                              source_file DESC, source_row ASC) AS rn
        FROM export_rows WHERE ten_san_pham IS NOT NULL) AS x
    WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY ten_san_pham ASC NULLS LAST, ten_phan_loai_hang ASC NULLS LAST)
            AS BIGINT) AS product_id,
       trim(ten_san_pham, ' ') AS product_name,
       trim(sku_san_pham, ' ') AS product_sku,
       trim(ten_phan_loai_hang, ' ') AS variant_name,
       trim(sku_phan_loai_hang, ' ') AS variant_sku,
       coalesce((SELECT r.label FROM rule_terms AS r
                 WHERE r.rule_set = 'product_category'
                   AND ((r.match_kind = 'contains' AND contains(lower(p.ten_san_pham), lower(r.pattern)))
                        OR (r.match_kind = 'like' AND lower(p.ten_san_pham) LIKE '%' || lower(r.pattern) || '%'))
                 ORDER BY r.priority LIMIT 1), 'Other') AS main_category,
       coalesce(CAST(gia_goc AS DECIMAL(18, 2)), 0) AS original_price,
       coalesce(CAST(gia_uu_dai AS DECIMAL(18, 2)), 0) AS discounted_price,
       coalesce(CAST(can_nang_san_pham AS DECIMAL(18, 4)), 0) AS product_weight,
       md5(coalesce(ten_san_pham, '') || '|' || coalesce(sku_san_pham, '')) AS product_key,
       'shopee_seller_center' AS _source_system
FROM picked AS p
