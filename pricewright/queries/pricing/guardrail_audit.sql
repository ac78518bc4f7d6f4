-- Uses: standard_prices
SELECT product_id, current_price, points::DOUBLE AS total_adj_pp, demand_cliff_price AS cliff_price,
       recommended_price, revenue_impact, risk_level,
       CASE WHEN 10 * new_price < 8 * old_price THEN 'deep_cut'
            WHEN new_price < old_price THEN 'cut'
            WHEN new_price = old_price THEN 'held'
            ELSE 'smaller_raise' END AS outcome,
       outcome = 'deep_cut' AND risk_level LIKE 'LOW%' AS understated
FROM standard_prices
WHERE points > 0 AND aim > 88 * cliff
