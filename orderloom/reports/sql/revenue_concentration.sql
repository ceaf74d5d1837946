SELECT customer_id, row_number() OVER ranking AS place, total_spent, sum(total_spent) OVER ranking AS running_spent,
    running_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT customer_id, sum(final_amount)::DECIMAL(28, 2) AS total_spent FROM warehouse_orders GROUP BY customer_id)
WINDOW ranking AS (ORDER BY total_spent DESC, customer_id)
