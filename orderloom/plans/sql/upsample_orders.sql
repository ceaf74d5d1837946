WITH templates AS (
    SELECT *, greatest(10000, 3 * count(*) OVER ()) AS target, count(*) OVER () AS template_count
    FROM {{enrich_orders}}
), replicas AS (
    SELECT *, unnest(range(ceil(target / template_count)::BIGINT)) AS replica_index FROM templates
), order_ids AS (
    SELECT 1000001 + position AS order_id, order_id AS template_order_id, replica_index,
        customer.id AS customer_id, customer, products
    FROM (SELECT *, order_sequence * ceil(target / template_count)::BIGINT + replica_index AS position FROM replicas)
    WHERE position < target
), lines AS (
    SELECT order_id, replica_index, generate_subscripts(products, 1) AS place, unnest(products) AS line FROM order_ids
), drawn AS (
    SELECT *,
        ('0x' || md5(concat_ws('|', 'synthetic_qty', order_id, line.id, replica_index))[:8])::BIGINT AS quantity_hash,
        ('0x' || md5(concat_ws('|', 'synthetic_discount', order_id, line.id, replica_index))[:8])::BIGINT
            AS discount_hash
    FROM lines
), varied AS (
    SELECT order_id, place, line.id, line.title, line.category, line.price,
        greatest(line.quantity + quantity_hash % 3 - 1, 1) AS quantity,
        round_even(least(greatest(line.discount + (discount_hash % 5 - 2) * 0.25e0, 0), 35) * 100, 0) / 100 AS discount
    FROM drawn
), baskets AS (
    SELECT order_id,
        list(struct_pack(id, title, category, price, quantity, discount) ORDER BY place) AS products,
        sum(quantity)::BIGINT AS total_items,
        round_even(coalesce(sum(gross), 0) * 100, 0) / 100 AS gross_amount,
        coalesce(sum(round_even(gross * (discount / 100) * 100, 0)), 0) / 100 AS total_discount_amount
    FROM (SELECT *, round_even(price * quantity * 100, 0) / 100 AS gross FROM varied)
    GROUP BY order_id
)
SELECT order_id, template_order_id, replica_index, order_timestamp,
    {id: customer_id, name: customer.name, email: customer.email, city: customer.city, signup_date: signup_date}
        AS customer,
    baskets.products,
    struct_pack(payment_method, payment_status, transaction_id) AS payment_details,
    CASE WHEN gross_amount >= 300 THEN 0 ELSE round_even((4.99e0 + 0.5e0 * total_items) * 100, 0) / 100 END
        AS shipping_cost,
    total_items, gross_amount, total_discount_amount,
    round_even((gross_amount - total_discount_amount) * 100, 0) / 100 AS net_amount
FROM order_ids
JOIN {{fields_of_order_ids}} USING (order_id, customer_id)
JOIN baskets USING (order_id)
