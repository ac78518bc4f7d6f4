-- Uses: master_view
WITH items AS (
    SELECT category, try_cast(regexp_extract(replace(lower(pack_size), 'single', '1'), '^\d+') AS BIGINT) AS pack_count,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS price
    FROM master_view
    GROUP BY product_id, category, pack_size
)
SELECT category, pack_count, count(*) AS products, round(avg(price / pack_count), 9) AS item_price,
       lag(item_price) OVER (PARTITION BY category ORDER BY pack_count) AS smaller_item_price,
       ifnull(item_price > smaller_item_price, false) AS inverted
FROM items
WHERE pack_count > 0
GROUP BY category, pack_count
