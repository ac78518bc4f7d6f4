WITH batches AS (
    SELECT batch_start, row_number() OVER (ORDER BY batch_start) AS batch
    FROM (SELECT DISTINCT date_trunc('quarter', received_on)::DATE AS batch_start FROM raw_transactions)
), snapshots AS (
    SELECT batch, order_id, struct_pack(user_id, product_id, price, quantity, ts, channel) AS sale
    FROM batches JOIN raw_transactions ON received_on < batch_start + INTERVAL 3 MONTH
    WINDOW copies AS (PARTITION BY batch, order_id ORDER BY ts, product_id, price, quantity, user_id, channel)
    QUALIFY row_number() OVER copies = 1 AND 0 < price AND price < 5000 AND 0 < quantity
), compared AS (
    SELECT ifnull(later.batch, earlier.batch + 1) AS batch, earlier.sale AS was, later.sale AS now
    FROM snapshots AS later
    FULL JOIN snapshots AS earlier
      ON earlier.batch + 1 = later.batch AND earlier.order_id IS NOT DISTINCT FROM later.order_id
)
SELECT batch_start, count(now) FILTER (was IS NULL) AS inserted,
       count(now) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS updated,
       count(was) FILTER (now IS NULL) AS deleted, count(now) AS stored_rows,
       ifnull(sum(round(now.price::VARCHAR::DECIMAL(38, 18) * now.quantity, 2)), 0)::DOUBLE AS stored_revenue
FROM batches LEFT JOIN compared USING (batch)
GROUP BY batch_start
