-- Uses: current_product_metrics, competitor_totals
WITH rivals AS (
    SELECT competitor_product_id AS sku, (attos // seen // 5e15::BIGINT + 1) // 2 AS theirs FROM competitor_totals
)
SELECT product_id, current_price,
       count(sku) FILTER (theirs < ours) AS cheaper_skus,
       count(sku) FILTER (10 * theirs BETWEEN 9 * ours AND 11 * ours) AS close_skus,
       first(sku ORDER BY abs(theirs - ours), theirs, sku) AS nearest_sku,
       first(theirs ORDER BY abs(theirs - ours), theirs) / 100 AS nearest_price
FROM (SELECT *, round(current_price * 100)::BIGINT AS ours FROM current_product_metrics)
LEFT JOIN rivals ON sku IS NOT NULL
GROUP BY product_id, current_price
