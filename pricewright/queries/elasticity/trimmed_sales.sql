-- The sales within their product's 5th to 95th price percentile, with all their columns.
-- Uses: exact_sales
WITH bounds AS (
    SELECT product_id,
           list(price ORDER BY price)[(5 * count(*) + 99) // 100] AS p5,
           list(price ORDER BY price)[(95 * count(*) + 99) // 100] AS p95
    FROM exact_sales
    GROUP BY product_id
)
SELECT * FROM exact_sales JOIN bounds USING (product_id) WHERE p5 <= price AND price <= p95
