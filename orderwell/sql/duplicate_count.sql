-- Rows repeating an earlier row on every export header and the file name.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at, source_row)
                                               FROM export_rows)) AS BIGINT) AS duplicate_rows
FROM export_rows
