-- uses: lowered_words
-- Classes from the exact overlap of every two documents. For small tables with distinct ids.
WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start + 1:start + 5], ' ')
        FOR start IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM lowered_words
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), paths AS (
    SELECT doc_id, doc_id AS reached FROM shingled
    UNION
    SELECT doc_id, other FROM paths JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled
JOIN (SELECT doc_id, min(reached) AS component_id FROM paths GROUP BY doc_id) USING (doc_id)
