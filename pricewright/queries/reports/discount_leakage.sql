-- Uses: exact_sales
WITH dated AS (
    SELECT *, date_trunc('month', order_ts) AS month_start FROM exact_sales WHERE order_ts IS NOT NULL
), listed AS (
    SELECT product_id, month_start, list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS list_price
    FROM dated
    GROUP BY ALL
), valued AS (
    SELECT *, price BETWEEN list_price / 4 AND list_price * 4 AS is_real,
           round(list_price::VARCHAR::DECIMAL(38, 18) * quantity * 100)::BIGINT AS list_cents
    FROM dated JOIN listed USING (product_id, month_start)
)
SELECT category, channel, count(*) AS sale_rows, count(*) FILTER (NOT is_real) AS suspect_rows,
       ifnull(sum(list_cents) FILTER (is_real), 0) / 100 AS list_revenue,
       ifnull(sum(list_cents - cents) FILTER (is_real AND cents < list_cents), 0) / 100 AS discounts,
       ifnull(sum(cents - list_cents) FILTER (is_real AND cents > list_cents), 0) / 100 AS surcharges,
       ifnull(sum(cents) FILTER (is_real), 0) / 100 AS revenue,
       sum(cents) FILTER (is_real) / nullif(sum(list_cents) FILTER (is_real), 0) AS price_realisation
FROM valued
GROUP BY category, channel
