-- Accounts connected by phones or addresses, found by passing on the smallest name.
WITH RECURSIVE cells AS (
    SELECT l.buyer_username, l.order_id,
           nfc_normalize(regexp_replace(e.so_dien_thoai, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS phone,
           nfc_normalize(regexp_replace(e.dia_chi_nhan_hang, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS address,
           greatest(coalesce(CAST(e.ma_giam_gia_cua_shop AS DECIMAL(18, 2)), 0),
                    coalesce(CAST(e.ma_giam_gia_cua_shopee AS DECIMAL(18, 2)), 0)) > 0 AS voucher
    FROM silver_lines AS l
    JOIN (SELECT * FROM export_rows WHERE ma_don_hang IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                     ORDER BY loaded_at DESC, source_file DESC, source_row) = 1) AS e
      ON e.ma_don_hang = l.order_id AND e.ten_san_pham IS NOT DISTINCT FROM l.raw_product_name
), traits AS (
    SELECT DISTINCT buyer_username, 'phone' || phone AS trait FROM cells WHERE phone <> ''
    UNION
    SELECT DISTINCT buyer_username, 'address' || address FROM cells WHERE address <> ''
), reached AS (
    SELECT DISTINCT buyer_username, buyer_username AS other FROM cells
    UNION
    SELECT r.buyer_username, b.buyer_username
    FROM reached AS r JOIN traits AS a ON a.buyer_username = r.other JOIN traits AS b ON b.trait = a.trait
), groups AS (
    SELECT buyer_username, min(other) AS group_name, count(*) AS group_accounts FROM reached GROUP BY 1
)
SELECT c.buyer_username, group_name, group_accounts, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (voucher) AS voucher_orders,
       (SELECT count(DISTINCT v.order_id) FROM cells AS v JOIN groups AS h ON h.buyer_username = v.buyer_username
        WHERE v.voucher AND h.group_name = g.group_name) AS group_voucher_orders
FROM cells AS c JOIN groups AS g ON g.buyer_username = c.buyer_username
GROUP BY 1, 2, 3
