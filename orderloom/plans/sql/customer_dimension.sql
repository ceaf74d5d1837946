SELECT user_id AS customer_id,
    trim(regexp_replace(concat(first_name, ' ', last_name), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS name,
    lower(coalesce(email, '')) AS email,
    address.city AS city
FROM shop_users
WHERE user_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY user_id)
