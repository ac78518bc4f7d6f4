-- Uses: cohort_estimates
WITH means AS (
    SELECT cohort, product_id, sum(attos) / sum(size) / 1e18 AS price, sum(units) / sum(size) AS units
    FROM cohort_bands
    WHERE basis = 'period'
    GROUP BY ALL
)
SELECT product_id, elasticity, earlier.price AS price_before, later.price AS price_after,
       earlier.units AS units_before, later.units AS units_after,
       greatest(units_before * (1 + elasticity * (price_after / price_before - 1)), 0) AS projected_units,
       projected_units / units_after AS projection_ratio
FROM cohort_estimates AS model JOIN means AS earlier USING (product_id) JOIN means AS later USING (product_id)
WHERE basis = 'period' AND model.cohort = 'earlier' AND earlier.cohort = 'earlier' AND later.cohort = 'later'
