WITH lines AS (SELECT seq, cart_id, unnest(products).id AS product_id FROM carts),
catalogue AS {{product_dimension}},
uses AS (
    SELECT 'unknown_user' AS problem, user_id AS missing_id, seq, cart_id
    FROM carts ANTI JOIN shop_users USING (user_id)
    UNION ALL
    SELECT 'unknown_product', product_id, seq, cart_id FROM lines ANTI JOIN catalogue USING (product_id)
    UNION ALL
    SELECT 'no_category', product_id, seq, cart_id FROM lines JOIN catalogue USING (product_id) WHERE category IS NULL
)
SELECT problem, missing_id, count(*) AS reference_count, count(DISTINCT cart_id) AS cart_count, min(seq) AS first_seq
FROM uses
WHERE missing_id IS NOT NULL
GROUP BY problem, missing_id
