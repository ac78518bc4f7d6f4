-- Uses: document_words
-- The empty token stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(lower_words, '')) AS token FROM document_words
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id IN (SELECT doc_id FROM training_documents) GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
