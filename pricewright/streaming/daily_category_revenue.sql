-- Uses: clean_transactions, clean_products
SELECT order_ts::DATE AS sale_date, category, count(*) AS orders, sum(quantity)::BIGINT AS units,
       sum(round(revenue * 100)::BIGINT) / 100 AS revenue
FROM clean_transactions JOIN clean_products USING (product_id)
WHERE order_ts IS NOT NULL
GROUP BY ALL
