-- uses: stg_order_items, stg_payments
WITH totals AS (
    SELECT *, abs(coalesce(item_total, 0) - coalesce(payment_total, 0)) AS difference,
           difference / nullif(item_total, 0) AS relative_difference
    FROM (SELECT order_id, sum(total_item_value) AS item_total FROM stg_order_items GROUP BY ALL)
    FULL JOIN (SELECT order_id, sum(payment_value) AS payment_total FROM stg_payments GROUP BY ALL) USING (order_id)
)
SELECT 'absolute' AS rule, * FROM totals WHERE difference > 0.01
UNION ALL SELECT 'relative', * FROM totals WHERE item_total > 0 AND 20 * difference > item_total
