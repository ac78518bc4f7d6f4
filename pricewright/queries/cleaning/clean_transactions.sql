-- Uses: ranked_order_rows
SELECT order_id, user_id, product_id, price, quantity,
       round(price::VARCHAR::DECIMAL(38, 18) * quantity, 2)::DOUBLE AS revenue, ts AS order_ts, channel
FROM ranked_order_rows
WHERE place = 1 AND is_valid
