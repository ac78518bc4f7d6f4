-- Every set of sales that some query estimates or prices on its own, as a basis and a cohort within it.
-- Uses: trimmed_sales
SELECT 'all' AS basis, '' AS cohort, * FROM exact_sales
UNION ALL SELECT 'trimmed', '', * EXCLUDE (p5, p95) FROM trimmed_sales
UNION ALL SELECT 'period', if(order_ts < '2025-07-01', 'earlier', 'later'), *
          FROM exact_sales WHERE order_ts IS NOT NULL
UNION ALL SELECT 'persona', persona, * FROM exact_sales WHERE persona IS NOT NULL
UNION ALL SELECT 'channel', channel, * FROM exact_sales WHERE channel IS NOT NULL
UNION ALL
SELECT 'year to quarter', quarter_start::VARCHAR, exact_sales.*
FROM exact_sales
JOIN (SELECT DISTINCT date_trunc('quarter', order_ts)::DATE AS quarter_start FROM exact_sales)
  ON order_ts >= quarter_start - INTERVAL 9 MONTH AND order_ts < quarter_start + INTERVAL 3 MONTH
