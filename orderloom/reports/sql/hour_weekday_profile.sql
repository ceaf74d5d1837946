SELECT weekday, order_hour, count(*) AS order_count, sum(total_items)::BIGINT AS units,
    sum(final_amount)::DECIMAL(28, 2) AS revenue, avg(order_complexity_score) AS mean_complexity,
    count(*) / sum(count(*)) OVER (PARTITION BY weekday) AS share_of_weekday
FROM (SELECT *, isodow(order_date)::INT AS weekday FROM warehouse_orders)
GROUP BY weekday, order_hour
