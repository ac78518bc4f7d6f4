-- Uses: standard_prices
WITH bills AS (
    SELECT user_id, product_id, count(*) AS orders,
           sum(quantity * old_price) AS old_bill, sum(quantity * new_price) AS new_bill
    FROM clean_transactions JOIN standard_prices USING (product_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, sum(orders)::BIGINT AS orders, sum(old_bill) / 100 AS current_cost,
       sum(new_bill) / 100 AS recommended_cost, sum(new_bill - old_bill) / 100 AS cost_change,
       first(product_id ORDER BY old_bill - new_bill, product_id) FILTER (new_bill > old_bill) AS hardest_hit_product
FROM bills
GROUP BY user_id
