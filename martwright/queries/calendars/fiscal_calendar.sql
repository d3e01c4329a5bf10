-- uses: daily_order_rows
WITH days AS (
    SELECT t::DATE AS date_day FROM range(DATE '2015-01-01', DATE '2022-12-31', INTERVAL 1 DAY) days(t)
), years AS (
    SELECT (year(date_day) - 1)::INT AS fiscal_year_number,
           lag(date_day) OVER (ORDER BY date_day) + 1 AS fiscal_year_start_date, date_day AS fiscal_year_end_date
    FROM days WHERE dayname(date_day) = 'Saturday' AND abs(date_day - make_date(year(date_day), 1, 31)) <= 3
), weeks AS (
    SELECT *, date_day - dayofweek(date_day)::INT AS week_start_date, week_start_date + 6 AS week_end_date,
           ((date_day - fiscal_year_start_date) // 7 + 1)::INT AS fiscal_week_of_year
    FROM days JOIN years ON date_day BETWEEN fiscal_year_start_date AND fiscal_year_end_date
), periods AS (
    SELECT unnest([1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49]) AS first_week, unnest(range(12))::INT AS earlier
)
SELECT weeks.*, fiscal_week_of_year - first_week + 1 AS fiscal_week_of_period, earlier + 1 AS fiscal_period_number,
       earlier // 3 + 1 AS fiscal_quarter_number, earlier % 3 + 1 AS fiscal_period_of_quarter,
       coalesce(n, 0) AS order_rows
FROM weeks ASOF JOIN periods ON fiscal_week_of_year >= first_week
LEFT JOIN daily_order_rows ON purchase_date = date_day
