WITH quartiles AS (
    SELECT dominant_category,
        list(final_amount ORDER BY final_amount)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list(final_amount ORDER BY final_amount)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile,
        3 * (upper_quartile::DECIMAL(28, 2) - lower_quartile) AS margin
    FROM warehouse_orders
    GROUP BY dominant_category
)
SELECT order_id, customer_id, dominant_category, final_amount, lower_quartile, upper_quartile,
    CASE WHEN final_amount > upper_quartile THEN 'high' ELSE 'low' END AS direction
FROM warehouse_orders JOIN quartiles USING (dominant_category)
WHERE final_amount NOT BETWEEN lower_quartile - margin AND upper_quartile + margin
