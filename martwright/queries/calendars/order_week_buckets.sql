SELECT order_id, order_purchase_timestamp::TIMESTAMP::DATE AS purchase_date,
       purchase_date - dayofweek(purchase_date)::INT AS week_start, week_start + 6 AS week_end,
       strftime(purchase_date, '%U')::INT AS week_of_year,
       date_trunc('week', purchase_date)::DATE AS iso_week_start, iso_week_start + 6 AS iso_week_end,
       week(purchase_date)::INT AS iso_week_of_year
FROM raw_orders
