-- Guests known by phone and the buyers who use the same phone.
WITH phones AS (
    SELECT l.order_id, l.buyer_username, trim(e.so_dien_thoai, ' ') AS phone_number
    FROM silver_lines AS l
    JOIN (SELECT * FROM export_rows WHERE ma_don_hang IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                     ORDER BY loaded_at DESC, source_file DESC, source_row) = 1) AS e
      ON e.ma_don_hang = l.order_id AND e.ten_san_pham IS NOT DISTINCT FROM l.raw_product_name
), guests AS (
    SELECT buyer_username AS guest_username, phone_number, count(DISTINCT order_id) AS guest_orders
    FROM phones WHERE buyer_username = 'phone_' || phone_number GROUP BY 1, 2
), known AS (
    SELECT phone_number, regexp_replace(buyer_username, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS buyer
    FROM phones WHERE buyer_username <> 'phone_' || phone_number
)
SELECT guest_username, g.phone_number, guest_orders, count(DISTINCT buyer) AS known_buyers,
       CASE WHEN count(DISTINCT buyer) = 1 THEN min(buyer) END AS matched_buyer
FROM guests AS g LEFT JOIN known AS k ON k.phone_number = g.phone_number
GROUP BY 1, 2, 3
