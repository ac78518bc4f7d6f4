-- Uses: standard_prices
SELECT product_id, aged.own IS NOT NULL AS in_model, aged.elasticity, aged.recommended_price, aged.revenue_impact,
       aged.action, aged.risk_level,
       fresh.elasticity AS fresh_elasticity, fresh.recommended_price AS fresh_price, fresh.action AS fresh_action
FROM cohort_prices AS aged JOIN standard_prices AS fresh USING (product_id, policy)
WHERE aged.scenario = 'stored model'
