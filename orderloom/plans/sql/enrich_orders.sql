WITH order_ids AS (
    SELECT cart_id AS order_id, min(user_id) AS customer_id, row_number() OVER (ORDER BY min(seq)) - 1 AS order_sequence
    FROM carts ANTI JOIN {{cart_rejects}} USING (cart_id)
    WHERE cart_id IS NOT NULL
    GROUP BY cart_id
), baskets AS (
    SELECT cart_id AS order_id,
        list(struct_pack(id := product_id, title, category, price, quantity, discount) ORDER BY seq, line_index)
            AS products,
        sum(quantity)::BIGINT AS total_items,
        round_even(coalesce(sum(gross_amount), 0) * 100, 0) / 100 AS gross_amount,
        round_even(coalesce(sum(discount_amount), 0) * 100, 0) / 100 AS total_discount_amount
    FROM {{priced_cart_lines}}
    GROUP BY cart_id
)
SELECT order_id, order_sequence, order_timestamp,
    struct_pack(id := customer_id, name, email, city, signup_date) AS customer,
    products,
    struct_pack(payment_method, payment_status, transaction_id) AS payment_details,
    CASE WHEN gross_amount >= 300 THEN 0 ELSE round_even((4.99e0 + 0.5e0 * total_items) * 100, 0) / 100 END
        AS shipping_cost,
    total_items, gross_amount, total_discount_amount,
    round_even((gross_amount - total_discount_amount) * 100, 0) / 100 AS net_amount
FROM order_ids
JOIN {{fields_of_order_ids}} USING (order_id, customer_id)
JOIN {{customer_dimension}} USING (customer_id)
JOIN baskets USING (order_id)
