WITH sound_lines AS (
    SELECT lines.*
    FROM {{priced_cart_lines}} AS lines JOIN carts USING (seq, cart_id)
    WHERE quantity IS NOT NULL AND category IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY seq) = len(products)
), totals AS (
    SELECT cart_id, sum(quantity)::BIGINT AS total_items,
        round_even(coalesce(sum(gross_amount), 0) * 100, 0) / 100 AS gross_amount,
        round_even(coalesce(sum(discount_amount), 0) * 100, 0) / 100 AS total_discount_amount
    FROM sound_lines
    GROUP BY cart_id
)
SELECT *, round_even((gross_amount - total_discount_amount) * 100, 0) / 100 AS net_amount,
    CASE WHEN gross_amount >= 300 THEN 0 ELSE round_even((4.99e0 + 0.5e0 * total_items) * 100, 0) / 100 END
        AS shipping_cost
FROM totals
