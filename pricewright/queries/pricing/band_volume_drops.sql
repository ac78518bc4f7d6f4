-- Uses: fixed_width_price_bands
SELECT * FROM fixed_width_price_bands WHERE 4 * band_qty < 3 * prev_qty
