-- Order ids on two or more landed rows, with their row counts.
SELECT ma_don_hang AS unique_field, count(*) AS n_records
FROM export_rows WHERE ma_don_hang IS NOT NULL
GROUP BY ma_don_hang HAVING count(*) > 1
