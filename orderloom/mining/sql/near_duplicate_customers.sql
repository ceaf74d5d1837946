-- levenshtein counts bytes, so it only narrows the search; the edit itself is tested on code points.
WITH people AS (
    SELECT customer_id, lower(name) AS name,
        lower(trim(regexp_replace(city, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))) AS city
    FROM {{customer_dimension}}
), close AS MATERIALIZED (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS x, b.name AS y
    FROM people AS a JOIN people AS b ON a.city = b.city AND a.customer_id < b.customer_id
    WHERE a.city <> '' AND a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 4
)
SELECT customer_a, customer_b, (x <> y)::INT AS edits
FROM close
WHERE list_bool_or([
    x[:cut] = y[:cut] AND (x[cut + 2:] IN (y[cut + 1:], y[cut + 2:]) OR x[cut + 1:] = y[cut + 2:])
    FOR cut IN range(length(x) + 1)
])
