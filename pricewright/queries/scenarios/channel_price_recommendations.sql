-- Uses: cohort_prices
SELECT product_id, cohort AS channel, current_price, current_units, elasticity,
       CASE WHEN own IS NOT NULL THEN 'channel' WHEN overall IS NOT NULL THEN 'product' ELSE 'default' END
           AS elasticity_source,
       demand_cliff_price, recommended_price, expected_units, revenue_impact, action, risk_level
FROM cohort_prices
WHERE scenario = 'channel' AND policy = 'standard'
