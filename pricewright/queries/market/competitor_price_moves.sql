-- Uses: competitor_price_history
SELECT date_trunc('month', valid_from)::DATE AS month_start,
       count(ratio) FILTER (ratio > 1) AS rises, count(ratio) FILTER (ratio < 1) AS cuts,
       count(*) - count(ratio) AS suspect_moves,
       100 * (geomean(if(ratio > 1, ratio, NULL)) - 1) AS mean_rise_pct,
       100 * (geomean(if(ratio < 1, ratio, NULL)) - 1) AS mean_cut_pct,
       100 * (geomean(ratio) - 1) AS mean_move_pct
FROM (
    SELECT valid_from, if(price / previous_price BETWEEN 0.25 AND 4, price / previous_price, NULL) AS ratio
    FROM competitor_price_history
    WHERE previous_price IS NOT NULL
)
GROUP BY month_start
