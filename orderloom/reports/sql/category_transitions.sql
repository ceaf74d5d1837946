WITH steps AS (
    SELECT customer_id, lag(dominant_category) OVER timeline AS from_category, dominant_category AS to_category,
        order_date - lag(order_date) OVER timeline AS gap
    FROM warehouse_orders
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date, order_hour, order_id)
    QUALIFY gap IS NOT NULL
)
SELECT from_category, to_category, count(*) AS step_count, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share, avg(gap) AS mean_days
FROM steps
GROUP BY from_category, to_category
