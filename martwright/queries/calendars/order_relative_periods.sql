SELECT order_id, order_estimated_delivery_date::TIMESTAMP::DATE AS due_date,
       due_date - 1 AS day_before, due_date + 1 AS day_after,
       due_date - 30 AS days_30_before, due_date + 30 AS days_30_after,
       (DATE '2018-10-31' - due_date)::INT AS days_since,
       ((DATE '2018-10-28' - due_date + dayofweek(due_date)) // 7)::INT AS weeks_since,
       date_diff('month', due_date, DATE '2018-10-31')::INT AS months_since,
       CASE weeks_since WHEN 1 THEN 'last' WHEN 0 THEN 'this' WHEN -1 THEN 'next' END AS week_label,
       CASE months_since WHEN 1 THEN 'last' WHEN 0 THEN 'this' WHEN -1 THEN 'next' END AS month_label,
       CASE months_since WHEN 1 THEN 'Sep' WHEN -1 THEN 'Nov' END AS adjacent_month_name,
       CASE months_since WHEN 1 THEN 9 WHEN -1 THEN 11 END AS adjacent_month_number,
       weeks_since BETWEEN -3 AND 4 AS near_weeks, months_since BETWEEN -2 AND 3 AS near_months
FROM raw_orders
