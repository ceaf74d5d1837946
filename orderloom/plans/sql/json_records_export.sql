SELECT seq, order_id,
    strftime(make_timestamp(epoch_us(order_timestamp)), '%Y-%m-%dT%H:%M:%SZ') AS order_timestamp,
    CASE WHEN customer IS NOT NULL THEN struct_update(customer, signup_date := customer.signup_date::VARCHAR) END
        AS customer,
    [
        CASE WHEN line IS NOT NULL THEN struct_update(
            line,
            price := CASE WHEN isfinite(line.price) THEN line.price END,
            discount := CASE WHEN isfinite(line.discount) THEN line.discount END
        ) END
        FOR line IN products
    ] AS products,
    payment_details,
    CASE WHEN isfinite(shipping_cost) THEN shipping_cost END AS shipping_cost
FROM order_documents
