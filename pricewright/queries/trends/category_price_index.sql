-- Uses: master_view
WITH monthly AS (
    SELECT category, product_id, date_trunc('month', order_ts)::DATE AS month_start,
           avg(price) AS price, sum(quantity) AS units
    FROM master_view
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT category, month_start, lag(month_start) OVER (PARTITION BY category ORDER BY month_start) AS base_month
    FROM monthly
    GROUP BY category, month_start
), links AS (
    SELECT this.category, this.month_start, count(base.units) AS matched_products,
           ifnull(sum(this.price * base.units) / sum(base.price * base.units), 1) AS price_link
    FROM monthly AS this
    JOIN months USING (category, month_start)
    LEFT JOIN monthly AS base ON base.product_id = this.product_id AND base.month_start = base_month
    GROUP BY ALL
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY category ORDER BY month_start) AS price_index FROM links
