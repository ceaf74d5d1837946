WITH daily AS (
    SELECT id AS product_id, sale_date, round_even(price * 100, 0)::BIGINT AS price_cents
    FROM (
        SELECT make_timestamp(epoch_us(order_timestamp))::DATE AS sale_date, unnest(products, recursive := true)
        FROM order_documents
    )
    WHERE id IS NOT NULL AND sale_date IS NOT NULL AND isfinite(price)
    GROUP BY id, sale_date, price_cents
    QUALIFY row_number() OVER (PARTITION BY id, sale_date ORDER BY count(*) DESC, price_cents) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
            - row_number() OVER (PARTITION BY product_id, price_cents ORDER BY sale_date) AS run
    FROM daily
)
SELECT product_id, min(sale_date) AS first_date, max(sale_date) AS last_date, price_cents, count(*) AS sale_days,
    lag(price_cents) OVER (PARTITION BY product_id ORDER BY min(sale_date)) AS previous_cents
FROM runs
GROUP BY product_id, price_cents, run
