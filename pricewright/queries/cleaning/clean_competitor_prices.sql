-- Uses: competitor_totals
SELECT competitor_product_id, mean_price AS avg_comp_price FROM competitor_totals
