-- Uses: exact_sales
SELECT concat_ws(',', if(grouping(category) = 0, 'category', NULL), if(grouping(persona) = 0, 'persona', NULL),
                 if(grouping(channel) = 0, 'channel', NULL), if(grouping(tier_rank) = 0, 'tier_rank', NULL))
           AS grouped_by,
       category, persona, channel, tier_rank, count(DISTINCT user_id) AS customers, sum(quantity)::BIGINT AS units,
       sum(cents) / 100 AS revenue, avg(price) AS avg_price
FROM exact_sales
GROUP BY CUBE (category, persona, channel, tier_rank)
HAVING count(*) > 0
