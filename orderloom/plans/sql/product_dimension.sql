SELECT product_id, title, category,
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(discount_percentage) THEN discount_percentage ELSE 0 END AS discount_percentage
FROM products
WHERE product_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY product_id)
