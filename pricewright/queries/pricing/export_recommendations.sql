-- Uses: recommend_prices
SELECT * REPLACE (nullif(product_id, '') AS product_id, nullif(category, '') AS category,
                  nullif(pack_size, '') AS pack_size),
       row_number() OVER (ORDER BY -revenue_impact, recommend_prices.product_id) AS impact_rank
FROM recommend_prices
