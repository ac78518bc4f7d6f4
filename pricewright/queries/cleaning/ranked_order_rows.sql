-- Every raw sales row with its place among the rows of its order.
SELECT order_id, user_id, product_id, price, quantity, ts, channel,
       row_number() OVER (PARTITION BY order_id ORDER BY ts, product_id, price, quantity, user_id, channel) AS place,
       coalesce(0 < price AND price < 5000 AND 0 < quantity, false) AS is_valid
FROM raw_transactions
