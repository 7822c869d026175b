-- One customer per resolved identity, from its row with the smallest untrimmed recipient
-- name (NULL last; ties to the latest landed row), numbered by identity.
WITH ident AS (
    SELECT *, coalesce(nullif(trim(nguoi_mua, ' '), ''),
                       'phone_' || nullif(trim(so_dien_thoai, ' '), ''),
                       'guest_' || ma_don_hang) AS identity
    FROM export_rows
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY identity
                                     ORDER BY ten_nguoi_nhan ASC NULLS LAST, loaded_at DESC,
                                              source_file DESC, source_row ASC) AS rn
        FROM ident) AS x
    WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY identity ASC NULLS LAST) AS BIGINT) AS customer_id,
       nullif(trim(nguoi_mua, ' '), '') AS raw_buyer_username,
       identity AS buyer_username,
       nullif(trim(nguoi_mua, ' '), '') IS NULL AS is_guest_customer,
       trim(ten_nguoi_nhan, ' ') AS recipient_name,
       trim(so_dien_thoai, ' ') AS phone_number,
       trim(tinh_thanh_pho, ' ') AS province,
       trim(tp_quan_huyen, ' ') AS district,
       trim(quan, ' ') AS ward,
       trim(dia_chi_nhan_hang, ' ') AS shipping_address,
       coalesce(trim(quoc_gia, ' '), 'VN') AS country,
       coalesce((SELECT r.label FROM rule_terms AS r
                 WHERE r.rule_set = 'province_region' AND r.pattern = p.tinh_thanh_pho
                 ORDER BY r.priority LIMIT 1), 'Other') AS region,
       md5(coalesce(identity, '') || '|' || coalesce(so_dien_thoai, '')) AS customer_key,
       'shopee_seller_center' AS _source_system
FROM picked AS p
