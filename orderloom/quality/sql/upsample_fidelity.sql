WITH lines AS (
    SELECT false AS is_synthetic, unnest(products, recursive := true) FROM {{enrich_orders}}
    UNION ALL
    SELECT true, unnest(products, recursive := true) FROM {{upsample_orders}}
), summaries AS (
    SELECT is_synthetic, category, count(*) AS line_count, sum(quantity) / count(*) AS mean_quantity,
        sum(round(discount * 100)) / 100 / count(*) AS mean_discount
    FROM lines
    GROUP BY is_synthetic, category
)
SELECT category,
    e.line_count AS enriched_lines, e.mean_quantity AS enriched_quantity, e.mean_discount AS enriched_discount,
    coalesce(s.line_count, 0) AS synthetic_lines, s.mean_quantity AS synthetic_quantity,
    s.mean_discount AS synthetic_discount
FROM (FROM summaries WHERE NOT is_synthetic) AS e
LEFT JOIN (FROM summaries WHERE is_synthetic) AS s USING (category)
