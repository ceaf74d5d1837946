-- Time, signup date and payment for a relation order_ids(order_id, customer_id) of the enclosing query.
WITH hashed AS (
    SELECT order_id, customer_id,
        ('0x' || md5(concat_ws('|', 'order_ts', order_id, customer_id))[:8])::BIGINT AS time_hash,
        ('0x' || md5(concat_ws('|', 'signup', customer_id))[:8])::BIGINT AS signup_hash,
        ('0x' || md5(concat_ws('|', 'payment', order_id, customer_id))[:8])::BIGINT AS payment_hash,
        ('0x' || md5(concat_ws('|', 'txn', order_id))[:8])::BIGINT AS transaction_hash,
        TIMESTAMP '2025-01-01' + to_days((time_hash % 365)::INT) + to_hours(time_hash // 365 % 24)
            + to_minutes(time_hash // 1000 % 60) AS order_timestamp
    FROM order_ids
)
SELECT order_id, customer_id, order_timestamp,
    (min(order_timestamp) OVER (PARTITION BY customer_id))::DATE - (30 + signup_hash % 720)::INT AS signup_date,
    ['card', 'paypal', 'bank_transfer', 'cash_on_delivery'][payment_hash % 4 + 1] AS payment_method,
    'paid' AS payment_status,
    printf('TXN-%08d', transaction_hash % 100000000) AS transaction_id
FROM hashed
