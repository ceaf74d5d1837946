WITH lines AS (
    SELECT seq, cart_id, generate_subscripts(products, 1) - 1 AS line_index, unnest(products) AS line FROM carts
), filled AS (
    SELECT seq, line_index, cart_id, line.id AS product_id, coalesce(line.title, p.title) AS title, p.category,
        round_even(CASE WHEN isfinite(line.price) THEN line.price ELSE p.price END * 100, 0) / 100 AS price,
        line.quantity AS quantity,
        round_even(CASE WHEN isfinite(line.discount_percentage) THEN line.discount_percentage
            ELSE coalesce(p.discount_percentage, 0) END * 100, 0) / 100 AS discount,
        line
    FROM lines LEFT JOIN {{product_dimension}} AS p ON p.product_id = line.id
    WHERE line IS NOT NULL
), grossed AS (
    SELECT *,
        round_even(CASE WHEN isfinite(line.total) THEN line.total ELSE price * quantity END * 100, 0) / 100
            AS gross_amount
    FROM filled
), netted AS (
    SELECT * EXCLUDE (line),
        round_even(CASE WHEN isfinite(line.discounted_total) THEN line.discounted_total
            ELSE gross_amount * (1 - discount / 100) END * 100, 0) / 100 AS net_amount
    FROM grossed
)
SELECT *, round_even((gross_amount - net_amount) * 100, 0) / 100 AS discount_amount FROM netted
