SELECT customer_id, row_number() OVER (ORDER BY lifetime_value_score DESC, customer_id) AS place,
    full_name, email_domain, customer_segment, lifetime_value_score
FROM warehouse_customers
QUALIFY place <= 10
