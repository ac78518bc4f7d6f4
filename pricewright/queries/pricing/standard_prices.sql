-- The ordinary recommendation of each product, with all working columns.
-- Uses: cohort_prices
SELECT * FROM cohort_prices WHERE scenario = 'plain' AND policy = 'standard'
