-- Uses: exact_sales
SELECT occasion, sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue
FROM exact_sales
WHERE occasion IS NOT NULL
GROUP BY ALL
