-- Uses: master_view, clean_competitor_prices
SELECT 'clean_transactions' AS relation_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM clean_transactions
UNION ALL SELECT 'clean_products', count(*), count(DISTINCT product_id) FROM clean_products
UNION ALL SELECT 'clean_consumers', count(*), count(DISTINCT user_id) FROM clean_consumers
UNION ALL SELECT 'clean_geography', count(*), count(DISTINCT order_id) FROM clean_geography
UNION ALL SELECT 'clean_competitor_prices', count(*), count(competitor_product_id) FROM clean_competitor_prices
UNION ALL SELECT 'master_view', count(*), count(DISTINCT product_id) FROM master_view
