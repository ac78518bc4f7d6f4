-- The price rule for every scenario and policy, in whole-number arithmetic.
-- Uses: cohort_signals
WITH policies AS (
    SELECT *, unnest([
               {policy: 'cautious', bases: [5, 3, 0, -3], cap: 5},
               {policy: 'standard', bases: [10, 6, 0, -6], cap: 20},
               {policy: 'bold', bases: [25, 15, 0, -25], cap: 30}
           ], max_depth := 2),
           1 + (abs(slope) >= 5000)::INT + (abs(slope) >= 10000)::INT + (abs(slope) >= 20000)::INT AS class
    FROM cohort_signals
), moved AS (
    SELECT *, least(greatest(bases[class] + trend + geo + rivalry, -cap), cap) AS points,
           old_price * (100 + points) AS aim,
           (if(points > 0, least(aim, 88 * cliff), greatest(aim, 80 * old_price)) + 50) // 100 AS new_price
    FROM policies
), projected AS (
    SELECT *, (2000000 * abs(new_price - old_price) + old_price) // nullif(2 * old_price, 0) AS millionths,
           sign(new_price - old_price) * ((millionths + 50) // 100) AS basis_points,
           ifnull((greatest(units * (10000 * old_price + slope * (new_price - old_price)), 0) + 5000 * old_price)
                  // nullif(10000 * old_price, 0), 0) AS new_units
    FROM moved
)
SELECT *, old_price / 100 AS current_price, new_price / 100 AS recommended_price,
       (new_price - old_price) / 100 AS price_change_abs, basis_points / 100 AS price_change_pct,
       takings / 100 AS current_revenue, new_price * new_units / 100 AS expected_revenue,
       (new_price * new_units - takings) / 100 AS revenue_impact,
       units::BIGINT AS current_units, new_units::DOUBLE AS expected_units, slope / 10000 AS elasticity,
       CASE class WHEN 1 THEN 'INELASTIC' WHEN 2 THEN 'MODERATELY ELASTIC' WHEN 3 THEN 'ELASTIC'
            ELSE 'HIGHLY ELASTIC' END AS elasticity_class,
       cliff / 100 AS demand_cliff_price,
       CASE WHEN basis_points > 800 THEN 'RAISE PRICE'
            WHEN basis_points > 200 THEN 'SLIGHT RAISE'
            WHEN basis_points > -200 THEN 'MAINTAIN'
            WHEN basis_points > -800 THEN 'SLIGHT REDUCE'
            ELSE 'REDUCE PRICE' END AS action,
       CASE WHEN millionths > 50000 AND abs(slope) > 20000 THEN 'HIGH — monitor weekly'
            WHEN millionths > 50000 AND abs(slope) > 10000 THEN 'MEDIUM — review after 2 weeks'
            WHEN 100 * new_price > 95 * cliff THEN 'MEDIUM — approaching demand cliff'
            ELSE 'LOW — safe to implement' END AS risk_level
FROM projected
