-- Uses: clean_transactions
WITH sold AS (
    SELECT lookup_table, key_value, count(*) AS sale_rows, sum(round(revenue * 100)::BIGINT) / 100 AS revenue
    FROM (
        SELECT unnest(['product_metadata', 'consumer_insights', 'geography_occasion']) AS lookup_table,
               unnest([product_id, user_id, order_id]) AS key_value, revenue
        FROM clean_transactions
    )
    GROUP BY ALL
), listed AS (
    SELECT 'product_metadata' AS lookup_table, product_id AS key_value, count(*) AS lookup_rows
    FROM product_metadata GROUP BY product_id
    UNION ALL SELECT 'consumer_insights', user_id, count(*) FROM consumer_insights GROUP BY user_id
    UNION ALL SELECT 'geography_occasion', order_id, count(*) FROM geography_occasion GROUP BY order_id
)
SELECT lookup_table, key_value,
       CASE WHEN listed.lookup_rows IS NULL THEN 'missing'
            WHEN sold.sale_rows IS NULL THEN 'unused'
            WHEN listed.lookup_rows > 1 THEN 'repeated' END AS problem,
       ifnull(lookup_rows, 0) AS lookup_rows, ifnull(sale_rows, 0) AS sale_rows, ifnull(revenue, 0) AS revenue
FROM sold FULL JOIN listed USING (lookup_table, key_value)
WHERE key_value IS NOT NULL AND problem IS NOT NULL
