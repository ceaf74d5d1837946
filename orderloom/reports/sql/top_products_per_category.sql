WITH lines AS (
    SELECT order_id, category, id AS product_id, quantity,
        CASE WHEN isfinite(price) THEN round_even(round_even(price * 100, 0) / 100 * quantity * 100, 0) ELSE 0 END
            AS cents,
        CASE WHEN isfinite(discount) THEN round_even(discount * 100, 0) / 100 ELSE 0 END AS percentage
    FROM (SELECT order_id, unnest(products, recursive := true) FROM order_documents)
    WHERE order_id IS NOT NULL AND id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
), sales AS (
    SELECT category, product_id,
        sum(cents - round_even(cents / 100 * (percentage / 100) * 100, 0))::BIGINT AS net_cents,
        sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
    FROM lines
    GROUP BY category, product_id
)
SELECT category, product_id, row_number() OVER (PARTITION BY category ORDER BY net_cents DESC, product_id) AS place,
    net_cents, units, order_count
FROM sales
QUALIFY place <= 5
