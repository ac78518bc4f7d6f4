-- Uses: standard_prices
SELECT product_id, category, pack_size, current_price, current_revenue, current_units, elasticity,
       demand_cliff_price AS cliff_price, trend AS trend_bonus_pp, geo AS geo_bonus_pp, rivalry AS comp_bonus_pp
FROM standard_prices
