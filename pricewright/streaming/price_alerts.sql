-- The alerts from July 2025 on, against the price ranges of the sales before.
-- Uses: master_view
WITH bounds AS (
    SELECT product_id,
           list(price ORDER BY price)[(5 * count(*) + 99) // 100] AS p5,
           list(price ORDER BY price)[(95 * count(*) + 99) // 100] AS p95
    FROM master_view
    WHERE order_ts < '2025-07-01'
    GROUP BY product_id
)
SELECT DISTINCT order_id, product_id, ts, price, p5, p95,
       CASE WHEN price > 2 * p95 THEN 'too_high' WHEN 2 * price < p5 THEN 'too_low' END AS alert
FROM raw_transactions JOIN bounds USING (product_id)
WHERE ts >= '2025-07-01' AND isfinite(price) AND 0 < price AND alert IS NOT NULL
