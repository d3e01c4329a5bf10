-- uses: purchases
SELECT customer_unique_id, max(full_date) AS last_purchase_date,
       ((SELECT max(full_date) + 1 FROM purchases) - max(full_date))::INT AS recency_days,
       count(DISTINCT order_key) AS frequency, coalesce(sum(total_sale_amount), 0) AS monetary
FROM purchases
GROUP BY customer_unique_id
