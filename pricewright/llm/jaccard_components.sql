-- Uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(lower_words[place:place + 2], ' ') AS shingle
    FROM (
        SELECT doc_id, lower_words, unnest(range(1, greatest(len(lower_words) - 1, 2))) AS place
        FROM document_words
        WHERE len(lower_words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
