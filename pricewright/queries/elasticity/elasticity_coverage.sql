-- Uses: product_elasticity, elasticity_steps
WITH counted AS (
    SELECT product_id, category,
           (SELECT count(*) FROM master_view WHERE product_id = listed.product_id) AS sale_rows,
           (SELECT count(*) FROM trimmed_sales WHERE product_id = listed.product_id) AS trimmed_rows,
           (SELECT count(DISTINCT price) FROM trimmed_sales WHERE product_id = listed.product_id) AS trimmed_prices,
           (SELECT count(step_elasticity) FROM elasticity_steps WHERE product_id = listed.product_id) AS usable_steps,
           (SELECT elasticity FROM product_elasticity WHERE product_id = listed.product_id) AS elasticity
    FROM clean_products AS listed
)
SELECT *, CASE WHEN sale_rows = 0 THEN 'unsold'
               WHEN trimmed_rows < 18 THEN 'too_few_sales'
               WHEN usable_steps = 0 THEN 'flat_price'
               WHEN elasticity > 0 THEN 'positive'
               WHEN elasticity = -3 THEN 'clamped'
               ELSE 'ok' END AS status
FROM counted
