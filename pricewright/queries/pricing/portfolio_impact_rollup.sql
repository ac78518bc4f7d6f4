-- Uses: standard_prices
SELECT ['action', 'category', 'total'][1 + grouping(category) + grouping(action)] AS grain, category, action,
       count(*) AS products, count(*) FILTER (risk_level LIKE 'HIGH%') AS high_risk_products,
       sum(takings) / 100 AS current_revenue, sum(new_price * new_units) / 100 AS expected_revenue,
       sum(new_price * new_units - takings) / 100 AS revenue_impact,
       sign(sum(slope * takings))
           * ((2 * abs(sum(slope * takings)) + sum(takings)) // nullif(2 * sum(takings), 0)) / 10000
           AS weighted_elasticity
FROM standard_prices
GROUP BY ROLLUP (category, action)
HAVING count(*) > 0
