SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name_short, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       dayofweek(d) NOT IN (0, 6) AS is_weekday, strftime(d, '%Y-%m') AS year_month,
       'Q' || quarter(d) || '-' || year(d) AS quarter_label
FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-07-15', INTERVAL 1 DAY)) AS DATE) AS d)
