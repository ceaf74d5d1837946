WITH buyers AS (
    SELECT customer_id, (SELECT max(order_date) FROM warehouse_orders) - max(order_date) AS recency_days,
        count(*) AS order_count, sum(final_amount)::DECIMAL(28, 2) AS total_spent
    FROM warehouse_orders
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
