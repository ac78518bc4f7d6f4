-- Uses: cohort_prices
SELECT product_id, policy, points::DOUBLE AS total_adj_pp, recommended_price, expected_units, revenue_impact,
       action, risk_level
FROM cohort_prices
WHERE scenario = 'plain'
