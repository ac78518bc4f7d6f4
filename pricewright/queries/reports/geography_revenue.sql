-- Uses: exact_sales
SELECT state, tier_rank, count(DISTINCT order_id) AS orders, sum(cents) / 100 AS revenue
FROM exact_sales
WHERE state IS NOT NULL
GROUP BY ALL
