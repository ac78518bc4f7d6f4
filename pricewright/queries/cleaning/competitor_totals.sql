-- Each competitor SKU's valid prices, summed exactly in units of 1e-18.
SELECT competitor_product_id, count(*) AS seen, avg(price) AS mean_price,
       sum(replace(price::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT) AS attos
FROM competitor_pricing
WHERE isfinite(price) AND 0 < price
GROUP BY ALL
