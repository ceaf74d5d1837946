WITH lines AS (
    SELECT id AS product_id, total, discounted_total,
        round_even(discount_percentage * 100, 0) / 100 AS discount,
        round_even(round_even(price * 100, 0) / 100 * quantity * 100, 0) AS gross_cents
    FROM (SELECT unnest(products, recursive := true) FROM carts)
    WHERE id IS NOT NULL AND quantity IS NOT NULL
        AND isfinite(price) AND isfinite(total) AND isfinite(discount_percentage) AND isfinite(discounted_total)
), gaps AS (
    SELECT product_id, round_even(total * 100, 0) - gross_cents AS gross_gap,
        round_even(discounted_total * 100, 0) - gross_cents + round_even(gross_cents / 100 * (discount / 100) * 100, 0)
            AS net_gap
    FROM lines
)
SELECT product_id, count(*) AS line_count,
    count(*) FILTER (gross_gap <> 0) AS gross_mismatches, count(*) FILTER (net_gap <> 0) AS net_mismatches,
    sum(gross_gap)::BIGINT AS gross_gap_cents, sum(net_gap)::BIGINT AS net_gap_cents,
    max(abs(net_gap))::BIGINT AS largest_net_gap_cents
FROM gaps
GROUP BY product_id
