-- One calendar row per distinct day with an order (all columns but the load stamp).
WITH days AS (
    SELECT DISTINCT CASE WHEN regexp_matches(ngay_dat_hang, '^\d{1,2}/\d{1,2}/\d{4}')
                         THEN CAST(strptime(split_part(ngay_dat_hang, ' ', 1), '%m/%d/%Y') AS DATE)
                         ELSE CAST(ngay_dat_hang AS DATE) END AS d
    FROM export_rows
    WHERE ngay_dat_hang IS NOT NULL AND trim(ngay_dat_hang, ' ') <> ''
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name, rpad(strftime(d, '%A'), 9, ' ') AS day_name,
       strftime(d, '%b') AS month_abbr, strftime(d, '%a') AS day_abbr,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday,
       month(d) = day(d) AS is_double_day_sale,
       CASE WHEN month(d) <> day(d) THEN NULL
            WHEN month(d) = 1 THEN '1.1 New Year Sale'
            WHEN month(d) = 6 THEN '6.6 Mid-Year Sale'
            WHEN month(d) = 9 THEN '9.9 Super Shopping Day'
            WHEN month(d) = 11 THEN '11.11 Singles Day'
            WHEN month(d) = 12 THEN '12.12 Birthday Sale'
            ELSE month(d) || '.' || month(d) || ' Sale' END AS sale_event_name,
       (month(d) * 100 + day(d)) IN (101, 430, 501, 902) AS is_vn_holiday,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
       CAST(last_day(d) AS DATE) AS last_day_of_month,
       CAST(date_trunc('week', d) AS DATE) AS first_day_of_week,
       'shopee_seller_center' AS _source_system
FROM days
