-- Uses: standard_prices
SELECT product_id, whole.current_price, whole.recommended_price, whole.action,
       trimmed.current_price AS trimmed_current_price, trimmed.demand_cliff_price AS trimmed_cliff_price,
       trimmed.recommended_price AS trimmed_recommended_price, trimmed.action AS trimmed_action,
       trimmed.action <> whole.action AS action_changed
FROM cohort_prices AS trimmed JOIN standard_prices AS whole USING (product_id, policy)
WHERE trimmed.scenario = 'trimmed'
