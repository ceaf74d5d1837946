WITH carried AS (
    SELECT customer.id AS customer_id, seq, order_timestamp,
        lower(coalesce(customer.email, '')) AS email, customer.city AS city, customer.signup_date AS signup_date
    FROM order_documents
    WHERE customer.id IS NOT NULL
)
SELECT customer_id, count(DISTINCT (email, city, signup_date)) AS profile_count, count(*) AS document_count,
    first(email ORDER BY seq) AS kept_email,
    first(city ORDER BY seq) AS kept_city,
    first(email ORDER BY order_timestamp DESC NULLS LAST, seq DESC) AS latest_email,
    first(city ORDER BY order_timestamp DESC NULLS LAST, seq DESC) AS latest_city
FROM carried
GROUP BY customer_id
HAVING profile_count > 1
