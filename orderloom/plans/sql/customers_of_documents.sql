-- Each shop's customer table, from the relation shop_documents of the enclosing query.
WITH customer_totals AS (
    SELECT shop_id, customer_id, count(*) AS total_orders,
        round_even(coalesce(sum(final_amount), 0) * 100, 0) / 100 AS total_spent
    FROM {{orders_of_documents}}
    GROUP BY shop_id, customer_id
), profiles AS (
    SELECT shop_id, customer.id AS customer_id,
        regexp_replace(coalesce(customer.name, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS full_name,
        lower(coalesce(customer.email, '')) AS email,
        customer.city AS city,
        greatest(DATE '2026-04-03' - customer.signup_date, 0) AS customer_tenure_days
    FROM {{accepted_documents}}
    QUALIFY seq = min(seq) OVER (PARTITION BY shop_id, customer.id)
)
SELECT shop_id, customer_id, full_name, email, string_split(email, '@')[-1] AS email_domain, city,
    customer_tenure_days, total_orders, total_spent, avg_order_value, lifetime_value_score, customer_segment
FROM {{scores_of_totals}} JOIN profiles USING (shop_id, customer_id)
