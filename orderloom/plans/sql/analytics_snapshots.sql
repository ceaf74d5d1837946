WITH sources AS (
    SELECT shop_id, file_path, record_count
    FROM {{preferred_source_scan}}
    WHERE source_choice = 'auto' AND file_path IS NOT NULL
),
shop_documents AS {{documents_of_shop_files}},
shop_orders AS (
    SELECT shop_id, count(*) AS order_count, sum(final_amount) AS amount FROM {{orders_of_documents}} GROUP BY shop_id
), shop_customers AS (
    SELECT shop_id, count(*) AS customer_count, sum(lifetime_value_score) AS score
    FROM {{customers_of_documents}}
    GROUP BY shop_id
), shop_accepted AS (
    SELECT shop_id, count(*) AS accepted_count FROM {{accepted_documents}} GROUP BY shop_id
)
SELECT shop_id, file_path AS source_path,
    CASE WHEN record_count IS NULL THEN 'unreadable' WHEN order_count IS NULL THEN 'empty' ELSE 'written' END
        AS outcome,
    record_count - coalesce(accepted_count, 0) AS rejected_count,
    CASE WHEN record_count IS NOT NULL THEN coalesce(order_count, 0) END AS order_count,
    CASE WHEN record_count IS NOT NULL THEN coalesce(customer_count, 0) END AS customer_count,
    CASE WHEN record_count IS NOT NULL THEN round(coalesce(amount, 0), 2) END AS final_amount_total,
    CASE WHEN record_count IS NOT NULL THEN round(coalesce(score, 0), 2) END AS score_total
FROM sources
LEFT JOIN shop_orders USING (shop_id)
LEFT JOIN shop_customers USING (shop_id)
LEFT JOIN shop_accepted USING (shop_id)
