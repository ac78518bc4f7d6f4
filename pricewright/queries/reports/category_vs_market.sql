-- Uses: category_performance, market_benchmarks
SELECT category, avg_price AS our_avg_price, (SELECT market_avg_price FROM market_benchmarks) AS market_avg_price
FROM category_performance
