-- The stream ends with exactly the batch result.
SELECT * FROM {{order_analytics}}
