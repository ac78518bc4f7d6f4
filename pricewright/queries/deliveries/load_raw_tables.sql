-- Uses: accepted_csv_records
WITH layouts (feed, names) AS (
    VALUES
        ('raw_transactions', ['order_id', 'user_id', 'product_id', 'price', 'quantity', 'ts', 'channel']),
        ('product_metadata', ['product_id', 'category', 'claims', 'ingredient_tags', 'pack_size']),
        ('consumer_insights', ['user_id', 'persona', 'income_bracket']),
        ('geography_occasion', ['order_id', 'state', 'city_tier', 'occasion']),
        ('competitor_pricing', ['competitor_product_id', 'price', 'ts'])
), cells AS (
    FROM (SELECT feed, 1 AS one, (price + 0.0)::VARCHAR AS price, COLUMNS(* EXCLUDE (feed, price))::VARCHAR
          FROM accepted_csv_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed, one))))
)
SELECT feed AS table_name, column_name, count(one) AS row_count, count(one) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(column_name IN ('price', 'quantity', 'ts'), NULL, ifnull(sum(length(cell)), 0))::BIGINT AS total_length
FROM (SELECT feed, unnest(names) AS column_name FROM layouts) LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name
