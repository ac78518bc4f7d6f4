-- Uses: competitor_totals
SELECT count(*) AS skus,
       ((sum(attos // seen + 1) // count(*)) // 5e15::BIGINT + 1) // 2 / 100 AS market_avg_price,
       list(mean_price ORDER BY mean_price)[(count(*) + 3) // 4] AS lower_quartile,
       list(mean_price ORDER BY mean_price)[(3 * count(*) + 3) // 4] AS upper_quartile
FROM competitor_totals
