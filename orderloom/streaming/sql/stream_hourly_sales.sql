SELECT to_timestamp(floor(epoch(order_timestamp) / 3600) * 3600) AS hour_start, count(*) AS order_count,
    coalesce(sum(list_sum([line.quantity FOR line IN products])), 0)::BIGINT AS units,
    coalesce(sum(list_sum([
        round_even(round_even(line.price * 100, 0) / 100 * line.quantity * 100, 0)
        FOR line IN products IF isfinite(line.price)
    ])), 0)::BIGINT AS gross_cents
FROM {{first_documents}}
WHERE order_timestamp IS NOT NULL
GROUP BY hour_start
