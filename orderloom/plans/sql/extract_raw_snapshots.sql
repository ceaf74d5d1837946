WITH resources(turn, resource_name, required) AS (
    VALUES
        (1, 'carts', ['id', 'userId', 'products']),
        (2, 'users', ['id', 'firstName', 'lastName', 'email']),
        (3, 'products', ['id', 'title', 'category', 'price'])
), collections AS (
    SELECT run_id, resource_name, count(cause) = 0 AS is_complete, flatten(list(records)) AS records
    FROM {{page_chains}}
    GROUP BY run_id, resource_name
), verdicts AS (
    SELECT run_id, turn, resource_name, len(records) AS fetched,
        CASE
            WHEN is_complete IS NOT TRUE THEN 'fetch_failed'
            WHEN len(records) = 0 THEN 'empty'
            WHEN NOT list_bool_and([list_has_all(json_keys(r), required) FOR r IN records]) THEN 'missing_keys'
            WHEN list_unique([json_extract(r, '$.id')::VARCHAR FOR r IN records]) < len(records) THEN 'duplicate_ids'
            ELSE 'saved'
        END AS verdict
    FROM (FROM (SELECT DISTINCT run_id FROM api_responses), resources)
    LEFT JOIN collections USING (run_id, resource_name)
), outcomes AS (
    SELECT *,
        CASE WHEN turn > min(turn) FILTER (verdict <> 'saved') OVER (PARTITION BY run_id)
            THEN 'skipped' ELSE verdict END AS outcome
    FROM verdicts
)
SELECT run_id, resource_name, outcome,
    CASE WHEN outcome NOT IN ('skipped', 'fetch_failed') THEN fetched END AS record_count
FROM outcomes
