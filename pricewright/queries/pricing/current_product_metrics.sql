-- Uses: product_totals
SELECT product_id, category, pack_size,
       avg_price AS current_price, total_revenue AS current_revenue, total_units AS current_units
FROM product_totals JOIN clean_products USING (product_id, category)
