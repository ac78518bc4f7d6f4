-- Uses: weekly_product_demand
WITH weeks AS (
    SELECT *, sum(units) OVER (PARTITION BY category, week_start) - units AS other_units
    FROM weekly_product_demand JOIN clean_products USING (product_id)
), spells AS (
    SELECT opening.product_id, opening.week_start, avg(week.median_price) AS price, sum(week.units)::BIGINT AS units,
           min(week.median_price)::VARCHAR::DECIMAL(30, 18) AS lowest,
           max(week.median_price)::VARCHAR::DECIMAL(30, 18) AS highest,
           nullif(sum(week.other_units), 0) AS other_units
    FROM weeks AS opening
    JOIN weeks AS week ON week.product_id = opening.product_id AND week.week_start - opening.week_start BETWEEN 0 AND 21
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT new.product_id, new.week_start AS change_week, old.price AS price_before, new.price AS price_after,
       old.units AS units_before, new.units AS units_after, new.other_units / old.other_units AS category_growth,
       (ln(new.units / new.other_units) - ln(old.units / old.other_units)) / ln(new.price / old.price)
           AS realised_elasticity
FROM spells AS old JOIN spells AS new ON new.product_id = old.product_id AND new.week_start = old.week_start + 28
WHERE new.lowest >= 1.03 * old.highest OR old.lowest >= 1.03 * new.highest
