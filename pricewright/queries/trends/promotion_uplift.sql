-- Uses: weekly_product_demand
WITH regular AS (
    SELECT product_id, list(median_price ORDER BY median_price)[(count(*) + 1) // 2] AS regular_price
    FROM weekly_product_demand
    GROUP BY ALL
), weeks AS (
    SELECT *, 10 * median_price::VARCHAR::DECIMAL(30, 18) <= 9 * regular_price::VARCHAR::DECIMAL(30, 18) AS promoted
    FROM weekly_product_demand JOIN regular USING (product_id)
), starts AS (
    SELECT product_id, week_start AS first_week FROM weeks WHERE promoted
    EXCEPT SELECT product_id, week_start + 7 FROM weeks WHERE promoted
), baselines AS (
    SELECT product_id, avg(units) AS baseline_units FROM weeks WHERE NOT promoted GROUP BY ALL
)
SELECT weeks.product_id, first_week, count(*) AS promoted_weeks, regular_price, min(median_price) AS lowest_price,
       sum(units)::BIGINT AS units, baseline_units, avg(weeks.units) / baseline_units AS uplift
FROM weeks
JOIN baselines USING (product_id)
ASOF JOIN starts ON starts.product_id = weeks.product_id AND week_start >= first_week
WHERE promoted
GROUP BY weeks.product_id, first_week, regular_price, baseline_units
