SELECT CAST(d AS DATE) AS date_key, CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       isodow(d) <= 5 AS is_weekday, CAST(week(d) AS INTEGER) AS iso_week, CAST(month(d) AS INTEGER) AS month_num,
       monthname(d) AS month_name, CAST(year(d) AS INTEGER) AS year_num, strftime(d, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(
        coalesce(min(call_date) - 30, DATE '2026-01-01'),
        coalesce(max(call_date) + 30, DATE '2026-12-31'),
        INTERVAL 1 DAY)) AS d
    FROM fact
)
