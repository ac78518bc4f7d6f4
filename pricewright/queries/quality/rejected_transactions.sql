-- Uses: ranked_order_rows
SELECT * EXCLUDE (place, is_valid),
       CASE WHEN place > 1 THEN 'duplicate'
            WHEN price IS NULL OR isnan(price) OR quantity IS NULL THEN 'missing_value'
            WHEN price <= 0 OR quantity <= 0 THEN 'not_positive'
            ELSE 'too_expensive' END AS reason
FROM ranked_order_rows
WHERE place > 1 OR NOT is_valid
