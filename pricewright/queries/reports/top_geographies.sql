-- Uses: geography_revenue
SELECT * FROM geography_revenue ORDER BY -revenue, state, tier_rank LIMIT 15
