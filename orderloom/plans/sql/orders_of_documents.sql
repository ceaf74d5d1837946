-- Each shop's order table, from the relation shop_documents of the enclosing query.
WITH accepted AS {{accepted_documents}},
lines AS (
    SELECT shop_id, order_id, line.id, line.category, line.quantity,
        CASE WHEN isfinite(line.price) THEN round_even(line.price * 100, 0) / 100 END AS price,
        CASE WHEN isfinite(line.discount) THEN round_even(line.discount * 100, 0) / 100 END AS discount
    FROM (SELECT shop_id, order_id, unnest(products) AS line FROM accepted)
), priced AS (
    SELECT *, round_even(price * quantity * 100, 0) AS gross_cents FROM lines
), totals AS (
    SELECT shop_id, order_id, sum(quantity)::BIGINT AS total_items, count(DISTINCT id) AS product_count,
        coalesce(sum(gross_cents), 0) / 100 AS gross_amount,
        coalesce(sum(round_even(gross_cents / 100 * (discount / 100) * 100, 0)), 0) / 100 AS total_discount_amount
    FROM priced
    GROUP BY shop_id, order_id
), dominant AS (
    SELECT shop_id, order_id, category AS dominant_category
    FROM priced
    WHERE category IS NOT NULL
    GROUP BY shop_id, order_id, category
    QUALIFY row_number() OVER (PARTITION BY shop_id, order_id ORDER BY coalesce(sum(gross_cents), 0) DESC, category) = 1
), headers AS (
    SELECT shop_id, order_id, customer.id AS customer_id, make_timestamp(epoch_us(order_timestamp)) AS utc,
        CASE WHEN isfinite(shipping_cost) THEN round_even(shipping_cost * 100, 0) / 100 END AS shipping
    FROM accepted
    QUALIFY seq = min(seq) OVER (PARTITION BY shop_id, order_id)
)
SELECT shop_id, order_id, customer_id, utc::DATE AS order_date, hour(utc) AS order_hour,
    total_items, gross_amount, total_discount_amount,
    round_even((gross_amount - total_discount_amount) * 100, 0) / 100 AS net_amount,
    round_even((net_amount + shipping) * 100, 0) / 100 AS final_amount,
    CASE WHEN gross_amount = 0 THEN 0 ELSE round_even(total_discount_amount / gross_amount * 10000, 0) / 10000 END
        AS discount_ratio,
    total_items + 2 * product_count AS order_complexity_score,
    dominant_category
FROM headers JOIN totals USING (shop_id, order_id) JOIN dominant USING (shop_id, order_id)
