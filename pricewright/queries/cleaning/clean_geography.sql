SELECT order_id,
       regexp_replace(state, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS state,
       regexp_replace(occasion, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS occasion,
       ifnull(try_cast(regexp_extract(city_tier, '^\p{Zs}*Tier ([123])\p{Zs}*$', 1) AS INT), 99) AS tier_rank
FROM geography_occasion
