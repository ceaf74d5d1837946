WITH RECURSIVE claims AS (
    SELECT user_id AS id, nullif(lower(email), '') AS email FROM shop_users WHERE user_id IS NOT NULL
    UNION
    SELECT customer.id, nullif(lower(customer.email), '') FROM order_documents WHERE customer.id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS target FROM claims AS a JOIN claims AS b USING (email)
), reached AS (
    SELECT DISTINCT id AS customer_id, id AS other FROM claims
    UNION
    SELECT customer_id, target FROM reached JOIN links ON source = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
