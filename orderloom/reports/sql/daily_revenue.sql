WITH daily AS (
    SELECT dominant_category, order_date, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
        sum(final_amount)::DECIMAL(28, 2) AS revenue
    FROM warehouse_orders
    GROUP BY dominant_category, order_date
)
SELECT d.*,
    sum(e.revenue) FILTER (e.order_date >= d.order_date - 6) AS revenue_7_days,
    sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)) AS revenue_month_to_date
FROM daily AS d JOIN daily AS e ON e.dominant_category = d.dominant_category AND e.order_date <= d.order_date
GROUP BY ALL
