-- The master view with money as whole numbers: the price in units of 1e-18 and the revenue in cents.
-- Uses: master_view
SELECT *, replace(price::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT AS attos,
       round(revenue * 100)::BIGINT AS cents
FROM master_view
