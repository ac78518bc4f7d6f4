-- Uses: ranked_order_rows
SELECT * EXCLUDE (place, is_valid) FROM ranked_order_rows WHERE place = 1
