WITH attempts AS (
    SELECT *, coalesce(http_status IN (429, 500, 502, 503, 504), true) AS is_transient
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 4
), endings AS (
    SELECT DISTINCT *
    FROM attempts
    WINDOW page AS (PARTITION BY run_id, resource_name, page_skip)
    QUALIFY attempt = coalesce(min(attempt) FILTER (NOT is_transient) OVER page, max(attempt) OVER page)
)
SELECT resource_name, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS pages,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (NOT is_transient AND http_status <> 200) AS refused,
    count(*) FILTER (is_transient) AS given_up,
    sum(attempt - 1)::BIGINT AS retries,
    sum(pow(2, attempt - 1) - 1)::BIGINT AS backoff_seconds
FROM endings
GROUP BY ALL
