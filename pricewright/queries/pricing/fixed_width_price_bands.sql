-- Uses: cohort_volumes
SELECT product_id, edge::DOUBLE AS price_band, size AS band_orders, units AS band_qty, units_below AS prev_qty,
       100 * (units - units_below) / units_below AS change_pct
FROM cohort_volumes
WHERE basis = 'all'
