-- DuckDB measures edit distance in bytes, so each pair is first rewritten with one byte per character.
-- Uses: clean_products
WITH labels AS (
    SELECT category, count(*) AS products, regexp_extract_all(lower(category), '(?s).') AS letters
    FROM clean_products
    WHERE category NOT IN ('Unknown', '')
    GROUP BY category
), pairs AS (
    SELECT own.category, own.products, other.category AS candidate, other.products AS support,
           own.letters AS own_letters, other.letters AS other_letters,
           list_distinct(own.letters || other.letters) AS alphabet
    FROM labels AS own JOIN labels AS other ON abs(len(own.letters) - len(other.letters)) <= 2
)
SELECT category, products, first(candidate ORDER BY support DESC, candidate) AS suggested_category,
       suggested_category <> category AS needs_fix
FROM pairs
WHERE levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN own_letters], ''),
                  array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other_letters], '')) <= 2
GROUP BY category, products
