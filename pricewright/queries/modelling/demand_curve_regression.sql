-- Uses: product_elasticity
WITH lines AS (
    SELECT product_id, regr_slope(ln(quantity), ln(price)) AS slope, regr_intercept(ln(quantity), ln(price)) AS height,
           regr_sxx(ln(quantity), ln(price)) AS sxx
    FROM trimmed_sales
    GROUP BY product_id
    HAVING count(*) >= 18 AND count(DISTINCT price) > 1
), errors AS (
    SELECT product_id, slope, height, count(*) AS sale_rows,
           sqrt(sum((ln(quantity) - height - slope * ln(price)) ^ 2) / (count(*) - 2) / sxx) AS spread
    FROM trimmed_sales JOIN lines USING (product_id)
    GROUP BY product_id, slope, height, sxx
)
SELECT product_id, sale_rows,
       if(abs(slope) < 1e-6, 0, slope) AS elasticity, if(abs(height) < 1e-6, 0, height) AS intercept,
       if(spread < 1e-6, 0, spread) AS std_error, product_elasticity.elasticity AS banded_elasticity
FROM errors LEFT JOIN product_elasticity USING (product_id)
