WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {{basket_members}})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
    count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
