WITH delays AS (
    SELECT make_timestamp(micros)::DATE AS order_date, (max(micros) OVER (ORDER BY seq) - micros) // 1000000 AS delay
    FROM (SELECT seq, epoch_us(order_timestamp) AS micros FROM order_documents WHERE order_timestamp IS NOT NULL)
)
SELECT order_date, count(*) AS document_count, count(*) FILTER (delay > 0) AS late_count,
    count(*) FILTER (delay > 3600) AS late_over_hour, count(*) FILTER (delay > 86400) AS late_over_day,
    max(delay) AS longest_delay_seconds
FROM delays
GROUP BY order_date
