-- The slope between neighbouring bands of at least five sales, in each cohort.
-- Uses: cohort_bands
SELECT basis, cohort, product_id, category, cheap.band, least(cheap.size, dear.size) AS weight,
       ln((dear.attos * cheap.size) / (cheap.attos * dear.size)) AS price_rise,
       CASE WHEN cheap.attos * dear.size = dear.attos * cheap.size THEN NULL
            WHEN cheap.units = dear.units THEN 0
            ELSE least(greatest(ln(dear.units / cheap.units) / price_rise, -4), 4) END AS slope
FROM cohort_bands AS cheap JOIN cohort_bands AS dear USING (basis, cohort, product_id, category)
WHERE dear.band - cheap.band = 1 AND weight >= 5
