SELECT product_id,
       if(label = 'Proten Shake', 'Protein Shake', ifnull(label, 'Unknown')) AS category,
       regexp_replace(claims, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS claims,
       ifnull(regexp_replace(ingredient_tags, '^\p{Zs}+|\p{Zs}+$', '', 'g'), 'Unknown') AS ingredient_tags,
       regexp_matches(wording, 'high[- ]protein')::INT AS is_high_protein,
       regexp_matches(wording, 'plant[- ]based')::INT AS is_plant_based,
       regexp_matches(wording, 'low[- ]sugar')::INT AS is_low_sugar,
       regexp_replace(pack_size, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS pack_size
FROM (
    SELECT *, regexp_replace(category, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS label, lower(ifnull(claims, '')) AS wording
    FROM product_metadata
)
