-- Uses: exact_sales
SELECT persona, count(DISTINCT user_id) AS customers, sum(cents) / 100 AS revenue,
       (sum(attos) // count(*) // 5e15::BIGINT + 1) // 2 / 100 AS avg_price_paid
FROM exact_sales
WHERE persona IS NOT NULL
GROUP BY ALL
