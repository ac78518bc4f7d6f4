-- Uses: ranked_order_rows
SELECT order_id, count(*) AS copies, count(DISTINCT version) AS versions,
       count(DISTINCT version) FILTER (is_valid) AS valid_versions, min(ts) AS first_ts, max(ts) AS last_ts,
       bool_or(is_valid) AND NOT bool_or(is_valid AND place = 1) AS sale_lost
FROM (SELECT *, struct_pack(user_id, product_id, price, quantity, ts, channel) AS version FROM ranked_order_rows)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING versions > 1
