-- Uses: exact_sales
SELECT category, count(DISTINCT order_id) AS orders, sum(cents) / 100 AS revenue,
       (sum(attos) // count(*) // 5e15::BIGINT + 1) // 2 / 100 AS avg_price
FROM exact_sales
GROUP BY ALL
