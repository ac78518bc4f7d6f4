-- Tries every cent between the current and the recommended price.
-- Uses: standard_prices
WITH options AS (
    SELECT *, [cent FOR cent IN generate_series(new_price::BIGINT, old_price::BIGINT, if(new_price > old_price, -1, 1))
               IF cent % 50 = 49 AND cent <> old_price][1] AS nearest
    FROM standard_prices
), decided AS (
    SELECT product_id, old_price, recommended_price, units, slope, cliff,
           CASE WHEN new_price = old_price THEN 'no_change_advised'
                WHEN new_price < old_price AND points > 0 THEN 'raise_blocked_by_cliff'
                WHEN new_price < old_price AND slope > 0 THEN 'cut_would_lose_volume'
                WHEN nearest IS NULL THEN 'move_too_small'
                ELSE 'repriced' END AS decision,
           if(decision = 'repriced', nearest, old_price) AS shelf,
           (2000000 * abs(shelf - old_price) + old_price) // nullif(2 * old_price, 0) AS move,
           ifnull((greatest(units * (10000 * old_price + slope * (shelf - old_price)), 0) + 5000 * old_price)
                  // nullif(10000 * old_price, 0), 0) AS sold,
           sign(shelf - old_price) * ((move + 50) // 100) AS move_points
    FROM options
)
SELECT product_id, old_price / 100 AS current_price, recommended_price, shelf / 100 AS shelf_price, decision,
       sold::DOUBLE AS expected_units, (shelf * sold - old_price * units) / 100 AS net_impact,
       CASE WHEN move_points > 800 THEN 'RAISE PRICE'
            WHEN move_points > 200 THEN 'SLIGHT RAISE'
            WHEN move_points > -200 THEN 'MAINTAIN'
            WHEN move_points > -800 THEN 'SLIGHT REDUCE'
            ELSE 'REDUCE PRICE' END AS action,
       CASE WHEN move > 50000 AND abs(slope) > 20000 THEN 'HIGH — monitor weekly'
            WHEN move > 50000 AND abs(slope) > 10000 THEN 'MEDIUM — review after 2 weeks'
            WHEN 100 * shelf > 95 * cliff THEN 'MEDIUM — approaching demand cliff'
            ELSE 'LOW — safe to implement' END AS risk_level
FROM decided
