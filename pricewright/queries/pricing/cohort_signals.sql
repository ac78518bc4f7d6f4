-- The inputs of the price rule as whole numbers: money in cents, elasticity in ten-thousandths.
-- A scenario names the sales that are priced and the estimates that they are priced with.
-- Uses: cohort_estimates, cohort_volumes, competitor_totals
WITH scenarios (scenario, basis) AS (
    VALUES ('plain', 'all'), ('stored model', 'all'), ('trimmed', 'trimmed'), ('channel', 'channel')
), totals AS (
    SELECT basis, cohort, product_id, category, pack_size,
           (sum(attos) // count(*) // 5e15::BIGINT + 1) // 2 AS old_price,
           sum(cents) AS takings, sum(quantity) AS units,
           3 * max(is_high_protein | is_plant_based) AS trend,
           if(5 * sum(cents) FILTER (tier_rank = 1) > 2 * sum(cents) FILTER (tier_rank > 0), 2, 0) AS geo
    FROM sales_cohorts
    GROUP BY ALL
), cliffs AS (
    SELECT basis, cohort, product_id, 100 * min(edge) AS found_cliff
    FROM cohort_volumes
    WHERE 4 * units < 3 * units_below
    GROUP BY ALL
), estimates AS (
    SELECT 'channel' AS scenario, cohort, product_id, elasticity AS own FROM cohort_estimates WHERE basis = 'channel'
    UNION ALL
    SELECT 'stored model', '', product_id, elasticity FROM cohort_estimates
    WHERE basis = 'period' AND cohort = 'earlier'
), market AS (
    SELECT list(attos // seen ORDER BY attos // seen)[(count(*) + 3) // 4] AS low,
           list(attos // seen ORDER BY attos // seen)[(3 * count(*) + 3) // 4] AS high
    FROM competitor_totals
)
SELECT scenario, totals.*, own, overall,
       round(10000 * coalesce(own, if(scenario = 'stored model', 0, overall), 0))::BIGINT AS slope,
       ifnull(found_cliff, 2 * old_price) AS cliff,
       if(old_price * 1e16::BIGINT < (SELECT low FROM market), 3, 0)
           - if(old_price * 1e16::BIGINT > (SELECT high FROM market), 2, 0) AS rivalry
FROM scenarios
JOIN totals USING (basis)
LEFT JOIN cliffs USING (basis, cohort, product_id)
LEFT JOIN estimates USING (scenario, cohort, product_id)
LEFT JOIN (SELECT product_id, elasticity AS overall FROM cohort_estimates WHERE basis = 'all') USING (product_id)
