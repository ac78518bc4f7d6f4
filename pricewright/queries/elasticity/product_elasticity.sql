-- Uses: cohort_estimates, product_totals
SELECT * EXCLUDE (basis, cohort, elasticity_class)
FROM cohort_estimates JOIN product_totals USING (product_id, category)
WHERE basis = 'all'
