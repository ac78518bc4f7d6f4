-- Uses: category_vs_market, persona_spend, top_geographies, occasion_volume
WITH stacked (report, measure, label, tier_rank, volume, revenue, avg_price, market_avg_price) AS (
    SELECT 'category_performance', revenue, category, NULL, orders, revenue, avg_price, NULL FROM category_performance
    UNION ALL SELECT 'persona_spend', revenue, persona, NULL, customers, revenue, avg_price_paid, NULL
              FROM persona_spend
    UNION ALL SELECT 'top_geographies', revenue, state, tier_rank, orders, revenue, NULL, NULL FROM top_geographies
    UNION ALL SELECT 'occasion_volume', revenue, occasion, NULL, units, revenue, NULL, NULL FROM occasion_volume
    UNION ALL SELECT 'category_vs_market', our_avg_price, category, NULL, NULL, NULL, our_avg_price, market_avg_price
              FROM category_vs_market
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY -measure, label, tier_rank) AS row_rank,
       * EXCLUDE (report, measure)
FROM stacked
