SELECT order_id, t::DATE AS purchase_date, year(t)::INT AS year, quarter(t)::INT AS quarter, month(t)::INT AS month,
       day(t)::INT AS day_of_month, dayofyear(t)::INT AS day_of_year, hour(t)::INT AS hour,
       (dayofweek(t) + 1)::INT AS day_of_week, isodow(t)::INT AS day_of_week_iso,
       dayname(t) AS day_name, dayname(t)[:3] AS day_name_short,
       monthname(t) AS month_name, monthname(t)[:3] AS month_name_short
FROM (SELECT order_id, order_purchase_timestamp::TIMESTAMP AS t FROM raw_orders)
