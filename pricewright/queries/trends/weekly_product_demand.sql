-- Uses: exact_sales
WITH weeks AS (
    SELECT product_id, date_trunc('week', order_ts)::DATE AS week_start, count(*) AS sale_rows,
           sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM exact_sales
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, ifnull(sum(units) OVER (
              PARTITION BY product_id ORDER BY week_start
              RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
          ), 0)::BIGINT AS prior_units
FROM weeks
