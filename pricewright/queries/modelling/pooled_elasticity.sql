-- Uses: trimmed_sales
WITH moments AS (
    SELECT product_id, regr_sxx(ln(quantity), ln(price)) AS sxx, regr_sxy(ln(quantity), ln(price)) AS sxy
    FROM trimmed_sales
    GROUP BY product_id
    HAVING count(DISTINCT price) > 1
), pooled AS (
    SELECT product_id, category, ifnull(sxx, 0) AS own_xx, ifnull(sxy, 0) AS own_xy,
           ifnull(sum(sxy) OVER (PARTITION BY category) / sum(sxx) OVER (PARTITION BY category), 0) AS shared
    FROM clean_products LEFT JOIN moments USING (product_id)
)
SELECT product_id, category, if(abs(shared) < 1e-9, 0, shared) AS category_elasticity,
       if(weight < 1e-9, 0, weight) AS own_weight, if(abs(blend) < 1e-9, 0, least(greatest(blend, -3), 3)) AS elasticity
FROM (SELECT *, own_xx / (own_xx + 1) AS weight, (own_xy + shared) / (own_xx + 1) AS blend FROM pooled)
