WITH parts AS (
    SELECT order_id, category,
        sum(CASE WHEN isfinite(price) THEN round_even(round_even(price * 100, 0) / 100 * quantity * 100, 0) ELSE 0 END)
            ::BIGINT AS gross_cents,
        sum(quantity)::BIGINT AS units
    FROM (SELECT order_id, unnest(products, recursive := true) FROM order_documents)
    WHERE order_id IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL
    GROUP BY order_id, category
)
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY gross_cents DESC, category) AS place,
    gross_cents / nullif(sum(gross_cents) OVER (PARTITION BY order_id), 0) AS share
FROM parts
