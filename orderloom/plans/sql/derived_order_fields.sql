WITH order_ids AS (
    SELECT DISTINCT cart_id AS order_id, user_id AS customer_id
    FROM carts
    WHERE cart_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT * FROM {{fields_of_order_ids}}
