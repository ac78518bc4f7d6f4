-- Uses: master_view
SELECT ifnull(sum(sales), 0)::BIGINT AS master_rows, count(*) AS products
FROM (SELECT product_id, count(*) AS sales FROM master_view GROUP BY ALL)
