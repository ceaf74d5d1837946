-- The pages that reading each collection comes to, one after the other, and why the last one failed.
WITH RECURSIVE attempts AS (
    SELECT DISTINCT *,
        coalesce(http_status IN (429, 500, 502, 503, 504), true) AS is_transient,
        CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 4
), answers AS (
    SELECT run_id, resource_name, page_skip, http_status,
        json_extract(body, '$.' || resource_name) AS listed,
        coalesce(json_extract(listed, '$[*]'), []) AS records,
        try_cast(trunc(try_cast(body ->> 'total' AS DOUBLE)) AS BIGINT) AS total,
        CASE
            WHEN is_transient THEN 'retries_exhausted'
            WHEN http_status <> 200 THEN 'refused'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN json_type(body, '$.' || resource_name) <> 'ARRAY' THEN 'not_a_list'
        END AS cause
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY run_id, resource_name, page_skip
        ORDER BY is_transient, CASE WHEN is_transient THEN -attempt ELSE attempt END
    ) = 1
), chain AS (
    SELECT run_id, resource_name, 0::BIGINT AS page_skip, coalesce(total, len(records)) AS total
    FROM (SELECT DISTINCT run_id, resource_name FROM attempts)
    LEFT JOIN (FROM answers WHERE page_skip = 0) USING (run_id, resource_name)
    UNION ALL
    SELECT run_id, resource_name, page_skip + len(records), chain.total
    FROM chain JOIN answers USING (run_id, resource_name, page_skip)
    WHERE cause IS NULL AND len(records) > 0 AND page_skip + len(records) < chain.total
)
SELECT run_id, resource_name, page_skip, http_status, records,
    CASE WHEN records IS NULL THEN 'no_response' ELSE cause END AS cause
FROM chain LEFT JOIN answers USING (run_id, resource_name, page_skip)
