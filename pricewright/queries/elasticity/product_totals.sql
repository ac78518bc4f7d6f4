-- Uses: exact_sales
SELECT product_id, category, (sum(attos) // count(*) // 5e15::BIGINT + 1) // 2 / 100 AS avg_price,
       sum(cents) / 100 AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM exact_sales
GROUP BY ALL
