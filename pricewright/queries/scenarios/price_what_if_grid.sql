-- Uses: standard_prices
WITH trials AS (
    SELECT product_id, change_pct::INT AS change_pct, cliff,
           (old_price * (100 + change_pct) + 50) // 100 AS tried_price,
           (greatest(units * (1000000 + slope * change_pct), 0) + 500000) // 1000000 AS tried_units
    FROM (SELECT *, unnest(generate_series(-20, 20, 2)) AS change_pct FROM standard_prices)
)
SELECT product_id, change_pct, tried_price / 100 AS trial_price, tried_units::DOUBLE AS expected_units,
       tried_price * tried_units / 100 AS expected_revenue,
       change_pct <= 0 OR 100 * tried_price <= 88 * cliff AS allowed,
       row_number() OVER (
           PARTITION BY product_id ORDER BY allowed DESC, tried_price * tried_units DESC, abs(change_pct), change_pct
       ) = 1 AS is_best
FROM trials
