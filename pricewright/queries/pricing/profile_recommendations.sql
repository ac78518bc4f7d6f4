-- Uses: recommend_prices
SELECT 'elasticity_class' AS section, elasticity_class AS item, count(*)::DOUBLE AS figure
FROM recommend_prices GROUP BY elasticity_class
UNION ALL SELECT 'action', action, count(*) FROM recommend_prices GROUP BY action
UNION ALL SELECT 'risk_level', risk_level, count(*) FROM recommend_prices GROUP BY risk_level
UNION ALL
SELECT 'elasticity', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
       unnest([count(*), avg(elasticity), stddev_samp(elasticity), min(elasticity), quantile_cont(elasticity, 0.25),
               quantile_cont(elasticity, 0.5), quantile_cont(elasticity, 0.75), max(elasticity)])
FROM recommend_prices
