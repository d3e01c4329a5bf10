-- uses: daily_order_rows
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
       y AS prior_year_date_day, w AS prior_year_over_year_date_day,
       (dayofweek(d) + 1)::INT AS day_of_week, isodow(d)::INT AS day_of_week_iso,
       dayname(d) AS day_of_week_name, dayname(d)[:3] AS day_of_week_name_short,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       d - dayofweek(d)::INT AS week_start_date, week_start_date + 6 AS week_end_date,
       week_start_date - 364 AS prior_year_week_start_date, week_end_date - 364 AS prior_year_week_end_date,
       strftime(d, '%U')::INT AS week_of_year,
       date_trunc('week', d)::DATE AS iso_week_start_date, iso_week_start_date + 6 AS iso_week_end_date,
       iso_week_start_date - 364 AS prior_year_iso_week_start_date,
       iso_week_end_date - 364 AS prior_year_iso_week_end_date,
       week(d)::INT AS iso_week_of_year,
       strftime(w, '%U')::INT AS prior_year_week_of_year, week(w)::INT AS prior_year_iso_week_of_year,
       month(d)::INT AS month_of_year, monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('month', y)::DATE AS prior_year_month_start_date, last_day(y) AS prior_year_month_end_date,
       quarter(d)::INT AS quarter_of_year, date_trunc('quarter', d)::DATE AS quarter_start_date,
       last_day(quarter_start_date + 70) AS quarter_end_date,
       year(d)::INT AS year_number, make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date, coalesce(n, 0) AS order_rows
FROM (
    SELECT t::DATE AS d, (t - INTERVAL 1 YEAR)::DATE AS y, t::DATE - 364 AS w
    FROM range(DATE '2015-01-01', DATE '2022-12-31', INTERVAL 1 DAY) days(t)
)
LEFT JOIN daily_order_rows ON purchase_date = d
