WITH gaps AS (
    SELECT customer_id, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM warehouse_orders)
)
SELECT customer_id, count(*) AS order_days, median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
    (SELECT max(order_date) FROM warehouse_orders) - max(order_date) AS days_since_last,
    (SELECT max(order_date) FROM warehouse_orders) - max(order_date) > max(gap) AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
