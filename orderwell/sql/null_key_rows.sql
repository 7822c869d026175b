-- Landed rows without an order id.
SELECT source_file, loaded_at, source_row, ten_san_pham AS product_name
FROM export_rows WHERE ma_don_hang IS NULL
