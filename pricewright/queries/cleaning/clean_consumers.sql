SELECT user_id,
       ifnull(regexp_replace(persona, '^\p{Zs}+|\p{Zs}+$', '', 'g'), 'unclassified') AS persona,
       regexp_replace(income_bracket, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS income_bracket
FROM consumer_insights
