-- Uses: substitute_links
WITH RECURSIVE reached (product_id, member) AS (
    SELECT product_id, product_id FROM substitute_links
    UNION
    SELECT reached.product_id, other_product_id
    FROM reached JOIN substitute_links ON substitute_links.product_id = member
)
SELECT *
FROM (SELECT product_id, category, count(*) AS link_count FROM substitute_links GROUP BY ALL)
JOIN (SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL) USING (product_id)
