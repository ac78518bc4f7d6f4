-- Uses: dedup_orders, master_view
WITH staged AS (
    SELECT 1 AS stage_no, order_id, price, quantity FROM raw_transactions
    UNION ALL SELECT 2, order_id, price, quantity FROM dedup_orders
    UNION ALL SELECT 3, order_id, price, quantity FROM clean_transactions
    UNION ALL SELECT 4, order_id, price, quantity FROM clean_transactions JOIN clean_products USING (product_id)
    UNION ALL SELECT 5, order_id, price, quantity
              FROM clean_transactions JOIN clean_products USING (product_id) LEFT JOIN clean_consumers USING (user_id)
    UNION ALL SELECT 6, order_id, price, quantity FROM master_view
)
SELECT stage, stages.stage_no, count(staged.stage_no) AS row_count, count(DISTINCT order_id) AS orders,
       ifnull(sum(quantity), 0)::BIGINT AS units,
       ifnull(round(sum(try_cast(price::VARCHAR AS DECIMAL(38, 18)) * quantity), 2), 0)::DOUBLE AS amount
FROM (VALUES ('raw', 1), ('deduplicated', 2), ('valid', 3), ('catalogued', 4), ('with_consumers', 5), ('master', 6))
     AS stages (stage, stage_no)
LEFT JOIN staged ON staged.stage_no = stages.stage_no
GROUP BY ALL
