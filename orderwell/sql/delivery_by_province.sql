-- Punctuality and median delivery days per province and carrier group.
WITH cells AS (
    SELECT l.order_id, l.expected_delivery_date AS expected, l.actual_delivery_date AS actual,
           date_diff('second', l.order_date, l.actual_delivery_date) // 86400 AS days,
           nullif(nfc_normalize(regexp_replace(e.tinh_thanh_pho, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS province,
           CASE WHEN l.shipping_carrier IS NOT NULL THEN coalesce(
               (SELECT arg_min(r.label, r.priority) FROM rule_terms AS r WHERE r.rule_set = 'carrier_group'
                AND CASE r.match_kind WHEN 'contains' THEN contains(lower(l.shipping_carrier), lower(r.pattern))
                                      WHEN 'like' THEN lower(l.shipping_carrier) LIKE '%' || lower(r.pattern) || '%'
                                      WHEN 'exact' THEN l.shipping_carrier = r.pattern
                                      WHEN 'exact_trimmed' THEN trim(l.shipping_carrier, ' ') = r.pattern
                                      ELSE true END), 'Other') END AS carrier_group
    FROM silver_lines AS l
    JOIN (SELECT * FROM export_rows WHERE ma_don_hang IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ma_don_hang, ten_san_pham
                                     ORDER BY loaded_at DESC, source_file DESC, source_row) = 1) AS e
      ON e.ma_don_hang = l.order_id AND e.ten_san_pham IS NOT DISTINCT FROM l.raw_product_name
), orders AS (
    SELECT province, carrier_group, order_id, coalesce(bool_or(actual > expected), false) AS late,
           coalesce(bool_or(actual <= expected), false) AS on_time, max(days) AS days
    FROM cells GROUP BY 1, 2, 3
), routes AS (
    SELECT province, carrier_group, count(*) AS orders, count(*) FILTER (on_time AND NOT late) AS on_time_orders,
           count(*) FILTER (late) AS late_orders, count(*) FILTER (NOT on_time AND NOT late) AS unknown_orders,
           CAST(median(days) AS DOUBLE) AS median_delivery_days
    FROM orders GROUP BY 1, 2
)
SELECT province, carrier_group, orders, on_time_orders, late_orders, unknown_orders,
       CAST(CASE WHEN on_time_orders + late_orders > 0
                 THEN floor((on_time_orders * 20000 / (on_time_orders + late_orders) + 1) / 2) / 100
                 ELSE 0 END AS DECIMAL(18, 2)) AS on_time_pct, median_delivery_days
FROM routes
