-- Uses: standard_prices
SELECT product_id, category, pack_size, current_price, recommended_price, price_change_abs, price_change_pct,
       current_revenue, expected_revenue, revenue_impact, current_units, expected_units, elasticity,
       elasticity_class, demand_cliff_price, action, risk_level
FROM standard_prices
