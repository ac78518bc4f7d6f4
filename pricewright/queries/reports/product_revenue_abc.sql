-- Uses: current_product_metrics
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY -cents, product_id) AS revenue_rank,
           row_number() OVER (PARTITION BY category ORDER BY -cents, product_id) AS category_rank,
           sum(cents) OVER (ORDER BY -cents, product_id) AS so_far, sum(cents) OVER () AS everything
    FROM (SELECT *, round(current_revenue * 100)::BIGINT AS cents FROM current_product_metrics)
)
SELECT product_id, category, current_revenue, revenue_rank, category_rank,
       so_far / nullif(everything, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - cents) < 80 * everything THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
