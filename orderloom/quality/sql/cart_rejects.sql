WITH lines AS (SELECT cart_id, unnest(products) AS line FROM carts),
faults AS (
    SELECT cart_id, 'unknown_user' AS reason FROM carts ANTI JOIN shop_users USING (user_id)
    UNION SELECT cart_id, 'conflicting_users' FROM carts GROUP BY cart_id HAVING count(DISTINCT user_id) > 1
    UNION SELECT cart_id, 'empty_basket' FROM carts WHERE coalesce(len(products), 0) = 0
    UNION SELECT cart_id, 'empty_basket' FROM lines WHERE line IS NULL
    UNION SELECT cart_id, 'bad_line' FROM lines WHERE line IS NOT NULL AND (line.id IS NULL OR line.quantity IS NULL)
    UNION SELECT cart_id, 'unknown_product' FROM lines
        WHERE line.id IS NOT NULL
            AND line.id NOT IN (SELECT product_id FROM {{product_dimension}} WHERE category IS NOT NULL)
), sizes AS (SELECT cart_id, min(seq) AS first_seq, count(*) AS record_count FROM carts GROUP BY cart_id)
SELECT first_seq, reason, cart_id, record_count FROM sizes JOIN faults USING (cart_id)
UNION ALL
SELECT first_seq, 'null_cart_id', cart_id, record_count FROM sizes WHERE cart_id IS NULL
