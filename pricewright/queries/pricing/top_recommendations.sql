-- Uses: recommend_prices
SELECT * FROM recommend_prices ORDER BY -revenue_impact, product_id LIMIT 5
