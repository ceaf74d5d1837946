WITH RECURSIVE members AS {{basket_members}},
total AS (SELECT count(DISTINCT order_id) AS baskets FROM members),
holders AS (
    SELECT order_id, [product_id] AS items FROM members
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM holders JOIN members USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT greatest(5, ceil(baskets / 2000)) FROM total)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS basket_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM holders
WHERE len(items) > 1
GROUP BY items
