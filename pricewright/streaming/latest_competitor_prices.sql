SELECT competitor_product_id, count(*) AS observations, avg(price) AS avg_comp_price, max(ts) AS latest_ts,
       first(price ORDER BY ts DESC, price) FILTER (ts IS NOT NULL) AS latest_price
FROM competitor_pricing
WHERE isfinite(price) AND 0 < price
GROUP BY ALL
