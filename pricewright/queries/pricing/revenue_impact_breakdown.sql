-- Uses: standard_prices
SELECT product_id, action, revenue_impact, (old_price * units - takings) / 100 AS baseline_gap,
       (new_price - old_price) * units / 100 AS price_effect, new_price * (new_units - units) / 100 AS volume_effect,
       (new_price * new_units - old_price * units) / 100 AS net_impact
FROM standard_prices
