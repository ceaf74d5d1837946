WITH observed AS (
    SELECT DISTINCT customer_id, batch_at, customer_segment, city
    FROM staged_customers
    WHERE customer_segment IS NOT NULL
), starts AS (
    FROM observed
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY batch_at)
    QUALIFY customer_segment IS DISTINCT FROM lag(customer_segment) OVER timeline
        OR city IS DISTINCT FROM lag(city) OVER timeline
), periods AS (
    SELECT customer_id, row_number() OVER timeline AS version_number, customer_segment, city,
        batch_at AS valid_from, lead(batch_at) OVER timeline AS valid_to
    FROM starts
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY batch_at)
)
SELECT periods.*, count(*) AS batch_count
FROM periods JOIN observed USING (customer_id)
WHERE batch_at >= valid_from AND (valid_to IS NULL OR batch_at < valid_to)
GROUP BY ALL
