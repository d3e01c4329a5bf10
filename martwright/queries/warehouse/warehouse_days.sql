SELECT strftime(d, '%Y%m%d') AS date_key, d::DATE AS full_date,
       year(d)::INT AS year, month(d)::INT AS month, quarter(d)::INT AS quarter,
       (dayofweek(d) + 1)::INT AS day_of_week, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) days(d)
