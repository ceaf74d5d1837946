-- Scores for a relation customer_totals(shop_id, total_orders, total_spent, ...) of the enclosing query.
WITH averaged AS (
    SELECT *, round_even(total_spent / total_orders * 100, 0) / 100 AS avg_order_value FROM customer_totals
), scaled AS (
    SELECT *,
        coalesce((total_spent - min(total_spent) OVER shop)
            / nullif(max(total_spent) OVER shop - min(total_spent) OVER shop, 0), 1) AS spent_scaled,
        coalesce((total_orders - min(total_orders) OVER shop)
            / nullif(max(total_orders) OVER shop - min(total_orders) OVER shop, 0), 1) AS orders_scaled,
        coalesce((avg_order_value - min(avg_order_value) OVER shop)
            / nullif(max(avg_order_value) OVER shop - min(avg_order_value) OVER shop, 0), 1) AS average_scaled
    FROM averaged
    WINDOW shop AS (PARTITION BY shop_id)
)
SELECT *,
    round_even((spent_scaled * 0.5e0 + orders_scaled * 0.3e0 + average_scaled * 0.2e0) * 100 * 100, 0) / 100
        AS lifetime_value_score,
    CASE WHEN lifetime_value_score >= 70 THEN 'High' WHEN lifetime_value_score >= 40 THEN 'Medium' ELSE 'Low' END
        AS customer_segment
FROM scaled
