-- Uses: band_volume_drops
SELECT DISTINCT ON (product_id) product_id, price_band AS cliff_price, prev_qty, band_qty
FROM band_volume_drops
ORDER BY product_id, price_band
