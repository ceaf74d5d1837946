-- The rows of the enclosing query's incoming_customers that the warehouse accepts, in its types.
WITH typed AS (
    SELECT * REPLACE (
        try_cast(customer_tenure_days AS INT) AS customer_tenure_days,
        try_cast(total_orders AS INT) AS total_orders,
        try_cast(total_spent::VARCHAR AS DECIMAL(18, 2)) AS total_spent,
        try_cast(avg_order_value::VARCHAR AS DECIMAL(18, 2)) AS avg_order_value,
        try_cast(lifetime_value_score::VARCHAR AS DECIMAL(7, 2)) AS lifetime_value_score
    )
    FROM incoming_customers
)
SELECT * FROM typed
WHERE length(full_name) <= 255 AND length(email) <= 254 AND length(email_domain) <= 255
    AND length(coalesce(city, '')) <= 255 AND length(customer_segment) <= 10
    AND customer_tenure_days >= 0 AND total_orders >= 0
    AND total_spent IS NOT NULL AND avg_order_value IS NOT NULL AND lifetime_value_score IS NOT NULL
