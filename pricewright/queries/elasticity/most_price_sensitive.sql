-- Uses: cohort_estimates
SELECT product_id, category, elasticity, elasticity_class
FROM cohort_estimates
WHERE basis = 'all'
ORDER BY -abs(elasticity), product_id
LIMIT 15
