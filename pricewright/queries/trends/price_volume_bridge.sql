-- Uses: exact_sales
WITH quarterly AS (
    SELECT category, product_id, date_trunc('quarter', order_ts)::DATE AS quarter_start,
           sum(cents) AS r1, sum(quantity) AS q1
    FROM exact_sales
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT category, product_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, r1 AS r0, q1 AS q0
    FROM quarterly
), compared AS (
    SELECT *, (2 * r0 * q1 + q0) // (2 * q0) AS at_old_price
    FROM quarterly FULL JOIN shifted USING (category, product_id, quarter_start)
)
SELECT category, quarter_start, ifnull(sum(r0), 0) / 100 AS previous_revenue,
       ifnull(sum(r1 - at_old_price), 0) / 100 AS price_effect,
       ifnull(sum(at_old_price - r0), 0) / 100 AS volume_effect,
       ifnull(sum(r1) FILTER (q0 IS NULL), 0) / 100 AS new_revenue,
       ifnull(sum(r0) FILTER (q1 IS NULL), 0) / 100 AS lost_revenue, sum(r1) / 100 AS revenue
FROM compared
GROUP BY category, quarter_start
HAVING count(q1) > 0
