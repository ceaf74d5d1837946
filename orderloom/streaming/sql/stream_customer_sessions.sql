WITH placed AS (
    SELECT DISTINCT customer.id AS customer_id, order_id, order_timestamp
    FROM order_documents
    WHERE customer.id IS NOT NULL AND order_id IS NOT NULL AND order_timestamp IS NOT NULL
), paused AS (
    SELECT *,
        epoch_us(order_timestamp)
            - lag(epoch_us(order_timestamp)) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS pause
    FROM placed
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS number
    FROM paused
)
SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end, count(*) AS event_count
FROM numbered
GROUP BY customer_id, number
