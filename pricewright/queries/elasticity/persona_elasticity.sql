-- Uses: product_elasticity
SELECT product_id, cohort AS persona, own.elasticity, own.estimation_confidence, elasticity_class,
       overall.elasticity AS overall_elasticity
FROM cohort_estimates AS own LEFT JOIN product_elasticity AS overall USING (product_id)
WHERE basis = 'persona'
