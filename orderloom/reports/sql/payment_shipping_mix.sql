WITH placed AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(order_timestamp)))::DATE AS order_month,
        payment_details.payment_method AS payment_method,
        CASE WHEN isfinite(shipping_cost) THEN round_even(shipping_cost * 100, 0) END AS cents
    FROM {{first_documents}}
    WHERE order_timestamp IS NOT NULL
)
SELECT order_month, payment_method, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS share,
    count(*) FILTER (cents = 0) AS free_orders, count(*) FILTER (cents IS NULL) AS unknown_orders,
    coalesce(sum(cents), 0)::BIGINT AS shipping_cents
FROM placed
GROUP BY order_month, payment_method
