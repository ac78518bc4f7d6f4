-- Each product's elasticity in each cohort in which it has one.
-- Uses: cohort_steps
SELECT basis, cohort, product_id, category,
       round(least(greatest(weighted_avg(slope, weight), -3), 3)::DECIMAL(18, 13), 4)::DOUBLE AS elasticity,
       sum(weight)::BIGINT AS estimation_confidence,
       CASE WHEN abs(elasticity) < 0.5 THEN 'INELASTIC'
            WHEN abs(elasticity) < 1 THEN 'MODERATELY ELASTIC'
            WHEN abs(elasticity) < 2 THEN 'ELASTIC'
            ELSE 'HIGHLY ELASTIC' END AS elasticity_class
FROM cohort_steps
WHERE slope IS NOT NULL
GROUP BY basis, cohort, product_id, category
