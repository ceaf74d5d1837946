WITH observed AS (
    SELECT DISTINCT customer_id, batch_at, customer_segment AS to_segment
    FROM staged_customers
    WHERE customer_segment IS NOT NULL
), moves AS (
    SELECT batch_at, to_segment,
        coalesce(lag(to_segment) OVER (PARTITION BY customer_id ORDER BY batch_at), customer_segment) AS from_segment
    FROM observed LEFT JOIN warehouse_customers USING (customer_id)
)
SELECT batch_at, from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_at, from_segment) AS share
FROM moves
GROUP BY batch_at, from_segment, to_segment
