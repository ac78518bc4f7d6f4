-- Uses: current_product_metrics
WITH pieces AS (
    SELECT product_id, 'claim' AS tag_kind, unnest(string_split(claims, ',')) AS piece FROM product_metadata
    UNION ALL SELECT product_id, 'ingredient', unnest(string_split(ingredient_tags, ',')) FROM product_metadata
), tags AS (
    SELECT DISTINCT product_id, tag_kind, lower(regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS tag FROM pieces
), indexed AS (
    SELECT *, current_price / nullif(avg(current_price) OVER (PARTITION BY category, pack_size), 0) AS relative_price
    FROM current_product_metrics
)
SELECT tag_kind, tag, count(*) AS products, sum(current_units)::BIGINT AS units,
       sum(round(current_revenue * 100)::BIGINT) / 100 AS revenue, avg(relative_price) AS price_index
FROM tags JOIN indexed USING (product_id)
WHERE tag <> ''
GROUP BY ALL
