WITH RECURSIVE members AS {{basket_members}},
edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (
    SELECT source AS product_id, count(*) AS partners, count(*) OVER () AS size FROM edges GROUP BY source
), scores AS (
    SELECT 0 AS iteration, product_id, size, 1 / size AS rank_score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, size, 0.15e0 / size + 0.85e0 * sum(rank_score * share)
    FROM scores JOIN edges ON source = product_id
    WHERE iteration < 20
    GROUP BY iteration, target, size
)
SELECT product_id, partners, rank_score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
