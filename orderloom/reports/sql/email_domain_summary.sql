WITH people AS (
    SELECT email_domain, count(*) AS customers,
        count(*) FILTER (customer_segment = 'High') AS high_customers,
        count(*) FILTER (customer_segment = 'Medium') AS medium_customers,
        count(*) FILTER (customer_segment = 'Low') AS low_customers,
        count(DISTINCT city) AS cities, avg(lifetime_value_score) AS mean_score
    FROM warehouse_customers
    GROUP BY email_domain
), sales AS (
    SELECT email_domain, count(*) AS order_count, sum(final_amount) AS revenue
    FROM warehouse_orders JOIN warehouse_customers USING (customer_id)
    GROUP BY email_domain
)
SELECT people.*, coalesce(order_count, 0) AS order_count, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue
FROM people LEFT JOIN sales USING (email_domain)
