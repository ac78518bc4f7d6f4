-- Uses: cohort_steps
SELECT product_id, category, band AS lower_band, slope AS step_elasticity, weight AS step_weight
FROM cohort_steps
WHERE basis = 'all'
