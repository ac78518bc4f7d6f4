-- Uses: substitute_links, weekly_product_demand
WITH shared AS (
    SELECT link.product_id, other_product_id, ln(own.units) AS y, ln(own.median_price) AS a, ln(other.median_price) AS b
    FROM substitute_links AS link
    JOIN weekly_product_demand AS own USING (product_id)
    JOIN weekly_product_demand AS other ON other.product_id = other_product_id AND other.week_start = own.week_start
), fitted AS (
    SELECT product_id, other_product_id, count(*) AS shared_weeks,
           if(min(a) < max(a) AND min(b) < max(b) AND corr(a, b) ^ 2 <= 0.99, 1 - corr(a, b) ^ 2, NULL) AS tolerance,
           (regr_slope(y, a) - regr_slope(y, b) * regr_slope(b, a)) / tolerance AS on_a,
           (regr_slope(y, b) - regr_slope(y, a) * regr_slope(a, b)) / tolerance AS on_b
    FROM shared
    GROUP BY product_id, other_product_id
)
SELECT product_id, other_product_id, shared_weeks,
       if(abs(on_a) < 1e-6, 0, on_a) AS own_elasticity, if(abs(on_b) < 1e-6, 0, on_b) AS cross_elasticity
FROM fitted
WHERE shared_weeks >= 18
