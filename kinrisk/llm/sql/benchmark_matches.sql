-- The 20 best documents for each benchmark item, by scoring every document that shares a term.
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), lengths AS (
    SELECT doc_id, 100 - 25 + (25 * sum(tf) * n_docs) // n_terms AS m
    FROM postings, corpus GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    WHERE NOT is_document GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
