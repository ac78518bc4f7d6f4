-- Uses: recommend_prices
WITH pieces AS (
    SELECT product_id, 'claim' AS kind, unnest(string_split(claims, ',')) AS piece FROM product_metadata
    UNION ALL SELECT product_id, 'ingredient', unnest(string_split(ingredient_tags, ',')) FROM product_metadata
), tags AS (
    SELECT DISTINCT product_id, kind, lower(regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS tag FROM pieces
), tagged AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM tags JOIN recommend_prices USING (product_id)
    WHERE tag <> ''
), pairs AS (
    SELECT one.product_id, other.product_id AS other_id, other.recommended_price AS other_price,
           one.price_change_abs * other.price_change_abs < 0 AS is_opposed,
           count(*) AS shared, max(one.size + other.size) - count(*) AS either
    FROM tagged AS one JOIN tagged AS other USING (category, kind, tag)
    WHERE one.pack_size IS NOT DISTINCT FROM other.pack_size AND one.product_id <> other.product_id
    GROUP BY ALL
    HAVING 100 * shared >= 60 * either
)
SELECT product_id, recommended_price, count(other_id) AS lookalikes, count(*) FILTER (WHERE is_opposed) AS opposed,
       min(other_price) AS lowest_price, max(other_price) AS highest_price,
       first(other_id ORDER BY shared / either DESC, other_id) AS closest_product,
       max(shared / either) AS closest_similarity
FROM recommend_prices LEFT JOIN pairs USING (product_id)
GROUP BY product_id, recommended_price
