-- Uses: cohort_bands
SELECT product_id, category, band AS price_band, attos / size / 1e18 AS band_price,
       units AS band_qty, size AS band_orders
FROM cohort_bands
WHERE basis = 'all' AND size >= 5
