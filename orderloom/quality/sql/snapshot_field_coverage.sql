WITH fields AS (
    SELECT file_path, required, records,
        unnest(list_distinct(required || flatten([json_keys(record) FOR record IN records]))) AS field_name
    FROM {{opened_files}}
    WHERE records IS NOT NULL
), kinds AS (
    SELECT *, [json_type(record, '/' || field_name) FOR record IN records] AS found FROM fields
)
SELECT file_path, field_name, list_contains(required, field_name) AS is_required, len(records) AS record_count,
    list_count(found) AS with_key,
    len([kind FOR kind IN found IF kind <> 'NULL']) AS with_value,
    CASE
        WHEN record_count = 0 THEN 'empty_input'
        WHEN with_key = 0 THEN 'missing_column'
        WHEN with_key < record_count THEN 'sparse'
        ELSE 'complete'
    END AS finding
FROM kinds
