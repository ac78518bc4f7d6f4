WITH seen AS (
    SELECT competitor_product_id, ts, min(price) AS price
    FROM competitor_pricing
    WHERE competitor_product_id IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND 0 < price
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY competitor_product_id ORDER BY ts)
              - row_number() OVER (PARTITION BY competitor_product_id, price ORDER BY ts) AS run
    FROM seen
)
SELECT competitor_product_id, min(ts) AS valid_from, lead(min(ts)) OVER periods AS valid_to,
       price, lag(price) OVER periods AS previous_price, count(*) AS observations
FROM runs
GROUP BY competitor_product_id, price, run
WINDOW periods AS (PARTITION BY competitor_product_id ORDER BY min(ts))
