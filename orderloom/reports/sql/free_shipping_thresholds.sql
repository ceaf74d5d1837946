SELECT threshold, customer_segment, count(*) AS order_count,
    count(*) FILTER (gross_amount >= threshold) AS free_orders,
    count(DISTINCT customer_id) FILTER (gross_amount >= threshold) AS free_customers,
    coalesce(sum(4.99 + 0.50 * total_items) FILTER (gross_amount < threshold), 0)::DECIMAL(28, 2) AS shipping_income
FROM (SELECT *, unnest([100, 200, 300, 400, 500]) AS threshold FROM warehouse_orders)
JOIN warehouse_customers USING (customer_id)
GROUP BY threshold, customer_segment
