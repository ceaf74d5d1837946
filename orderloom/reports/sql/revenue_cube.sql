SELECT grouping(customer_segment, dominant_category, order_month)::INT AS total_level,
    customer_segment, dominant_category, order_month, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(gross_amount)::DECIMAL(28, 2) AS gross_amount,
    sum(total_discount_amount)::DECIMAL(28, 2) AS discount_amount,
    sum(final_amount)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM warehouse_orders)
JOIN warehouse_customers USING (customer_id)
GROUP BY CUBE (customer_segment, dominant_category, order_month)
HAVING count(*) > 0
