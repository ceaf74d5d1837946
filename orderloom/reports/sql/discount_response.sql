WITH points AS (
    SELECT category, discount AS x, ln(quantity) AS y
    FROM (SELECT unnest(products, recursive := true) FROM {{first_documents}})
    WHERE category IS NOT NULL AND quantity > 0 AND isfinite(discount)
)
SELECT category, count(*) AS line_count,
    CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(x, y), 2) END AS r_squared
FROM points
GROUP BY category
