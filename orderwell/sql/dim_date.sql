-- The order-day calendar with year-month keys and flags relative to the run date (the
-- day after the newest order day).
WITH run AS (SELECT CAST(max(full_date) + INTERVAL 1 DAY AS DATE) AS as_of FROM silver_dates)
SELECT date_key, full_date AS date, year, quarter, month, week_of_year, day_of_month, day_of_week,
       month_name, day_name, month_abbr, day_abbr, is_weekend, is_weekday, is_double_day_sale,
       sale_event_name, is_vn_holiday, first_day_of_month, last_day_of_month, first_day_of_week,
       CAST(year * 100 + month AS INTEGER) AS year_month_key,
       strftime(full_date, '%Y-%m') AS year_month,
       full_date = run.as_of AS is_today,
       full_date = CAST(run.as_of - INTERVAL 1 DAY AS DATE) AS is_yesterday,
       full_date >= CAST(date_trunc('month', run.as_of) AS DATE) AS is_current_month,
       full_date >= CAST(date_trunc('year', run.as_of) AS DATE) AS is_current_year
FROM silver_dates, run
