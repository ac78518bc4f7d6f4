-- Uses: standard_prices
SELECT product_id, current_price, bases[class]::DOUBLE AS base_pp, points::DOUBLE AS total_adj_pp,
       aim / 10000 AS target_price, recommended_price
FROM standard_prices
