-- The four equal-count bands of each product's trimmed sales in each cohort, whatever their size.
-- Uses: sales_cohorts
WITH kept AS (
    SELECT basis, cohort, product_id, category, order_id, price, attos, quantity
    FROM sales_cohorts
    WINDOW product AS (PARTITION BY basis, cohort, product_id)
    QUALIFY count(*) OVER (product ORDER BY price) >= (5 * count(*) OVER product + 99) // 100
        AND rank() OVER (product ORDER BY price) <= (95 * count(*) OVER product + 99) // 100
)
SELECT basis, cohort, product_id, category, band::INT AS band,
       sum(attos) AS attos, sum(quantity)::BIGINT AS units, count(*) AS size
FROM (SELECT *, ntile(4) OVER (PARTITION BY basis, cohort, product_id ORDER BY price, order_id) AS band FROM kept)
GROUP BY ALL
