-- Every accepted record with the typed value of each known column.
-- Uses: rejected_csv_lines
SELECT file_name, line_no, feed,
       nullif(fields[list_position(names, 'order_id')], '') AS order_id,
       nullif(fields[list_position(names, 'user_id')], '') AS user_id,
       nullif(fields[list_position(names, 'product_id')], '') AS product_id,
       nullif(fields[list_position(names, 'channel')], '') AS channel,
       nullif(fields[list_position(names, 'category')], '') AS category,
       nullif(fields[list_position(names, 'claims')], '') AS claims,
       nullif(fields[list_position(names, 'ingredient_tags')], '') AS ingredient_tags,
       nullif(fields[list_position(names, 'pack_size')], '') AS pack_size,
       nullif(fields[list_position(names, 'persona')], '') AS persona,
       nullif(fields[list_position(names, 'income_bracket')], '') AS income_bracket,
       nullif(fields[list_position(names, 'state')], '') AS state,
       nullif(fields[list_position(names, 'city_tier')], '') AS city_tier,
       nullif(fields[list_position(names, 'occasion')], '') AS occasion,
       nullif(fields[list_position(names, 'competitor_product_id')], '') AS competitor_product_id,
       try_cast(fields[list_position(names, 'price')] AS DOUBLE) AS price,
       try_cast(fields[list_position(names, 'quantity')] AS BIGINT) AS quantity,
       try_cast(fields[list_position(names, 'timestamp')] AS TIMESTAMP) AS ts
FROM csv_record_shapes ANTI JOIN rejected_csv_lines USING (file_name, line_no)
