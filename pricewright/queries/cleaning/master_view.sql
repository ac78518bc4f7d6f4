-- Uses: clean_transactions, clean_products, clean_consumers, clean_geography
SELECT clean_transactions.*, category, pack_size, COLUMNS('^is_'), persona, income_bracket, state, occasion, tier_rank
FROM clean_transactions
LEFT JOIN clean_geography USING (order_id)
LEFT JOIN clean_consumers USING (user_id)
JOIN clean_products USING (product_id)
