WITH incoming_customers AS (FROM staged_customers),
applied AS (SELECT customer_id, max(batch_at) AS last_batch_at FROM {{storable_customers}} GROUP BY customer_id)
SELECT * EXCLUDE (load_action) FROM {{upsert_customers}} LEFT JOIN applied USING (customer_id)
