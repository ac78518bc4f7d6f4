-- The pairs of products that enough customers switched between, in both directions.
-- Uses: clean_transactions, clean_products
WITH purchases AS (
    SELECT user_id, category, product_id,
           lag(product_id) OVER history AS bought_before, lead(product_id) OVER history AS bought_after,
           count(DISTINCT user_id) OVER (PARTITION BY product_id) AS buyers
    FROM clean_transactions JOIN clean_products USING (product_id)
    WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id, category ORDER BY order_ts, order_id)
), one_sided AS (
    SELECT product_id, other_product_id, category
    FROM (SELECT *, unnest([bought_before, bought_after]) AS other_product_id FROM purchases)
    WHERE other_product_id <> product_id
    GROUP BY product_id, other_product_id, category, buyers
    HAVING count(DISTINCT user_id) >= 3 AND 50 * count(DISTINCT user_id) >= buyers
)
SELECT * FROM one_sided INTERSECT SELECT other_product_id, product_id, category FROM one_sided
