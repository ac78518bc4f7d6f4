-- Uses: master_view, competitor_price_history
WITH ours AS (
    SELECT category, order_ts::DATE AS sale_date, avg(price) AS our_avg_price
    FROM master_view
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), market AS (
    SELECT sale_date, count(price) AS market_skus, avg(price) AS market_price
    FROM (SELECT DISTINCT sale_date FROM ours)
    LEFT JOIN competitor_price_history
      ON valid_from::DATE <= sale_date AND sale_date < ifnull(valid_to::DATE, DATE 'infinity')
    GROUP BY ALL
)
SELECT *, our_avg_price / market_price AS price_ratio FROM ours JOIN market USING (sale_date)
