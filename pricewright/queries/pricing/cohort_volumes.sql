-- Each product's volume in the price bands 10 wide that hold three sales or more, in each cohort.
-- Uses: sales_cohorts
SELECT basis, cohort, product_id, (attos // 1e19::HUGEINT * 10)::BIGINT AS edge,
       count(*) AS size, sum(quantity)::BIGINT AS units,
       lag(units) OVER (PARTITION BY basis, cohort, product_id ORDER BY edge) AS units_below
FROM sales_cohorts
GROUP BY basis, cohort, product_id, edge
HAVING size > 2
