SELECT month_start, count(*) AS received_rows, count(*) FILTER (delay > 7) AS late_over_7_days,
       count(*) FILTER (delay > 30) AS late_over_30_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99_pct, max(delay) AS longest_delay
FROM (SELECT date_trunc('month', ts)::DATE AS month_start, received_on - ts::DATE AS delay FROM raw_transactions)
WHERE month_start IS NOT NULL
GROUP BY month_start
