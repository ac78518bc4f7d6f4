-- Uses: clean_transactions, clean_products
WITH purchases AS (
    SELECT user_id, category, order_ts::DATE AS day, price::VARCHAR::DECIMAL(26, 20) AS paid,
           quantile_disc(paid, 0.5) OVER (PARTITION BY product_id) AS usual
    FROM clean_transactions JOIN clean_products USING (product_id)
    WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
), ends AS (
    SELECT *, (
        SELECT min(later.day) FROM purchases AS later
        WHERE later.user_id = purchases.user_id AND later.category = purchases.category AND later.day > purchases.day
    ) AS next_day
    FROM purchases
), waits AS (
    SELECT category, if(10 * paid <= 9 * usual, 'discounted', 'regular') AS price_kind, next_day,
           ceil((coalesce(next_day, max(day) OVER ()) - day) / 7)::INT AS week_no
    FROM ends
), events AS (
    SELECT category, price_kind, week_no, count(*) AS repurchases FROM waits WHERE next_day IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT category, price_kind, events.week_no, count(*) AS at_risk, repurchases
    FROM events JOIN waits USING (category, price_kind)
    WHERE waits.week_no >= events.week_no
    GROUP BY ALL
)
SELECT *,
       1 - product(1 - repurchases / at_risk) OVER (PARTITION BY category, price_kind ORDER BY week_no) AS returned_share
FROM risks
