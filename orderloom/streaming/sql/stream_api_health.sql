WITH requests AS (
    SELECT resource_name, http_status, (epoch_us(fetched_at) // 900000000 - unnest([0, 1, 2, 3])) * 900 AS start
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT resource_name, to_timestamp(start) AS period_start, count(*) AS requests,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, count(*) FILTER (http_status = 429) AS throttled,
    failures / count(*) AS failure_rate
FROM requests
GROUP BY resource_name, start
