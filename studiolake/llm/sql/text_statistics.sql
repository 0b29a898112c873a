-- The counts on which a text fails before its fertility is looked at. For distinct ids.
WITH pieces AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
        unnest([words[place + 1:place + 3] FOR place IN range(len(words) - 2)]) AS three_words
    FROM pieces
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 3)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM pieces
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY 1) USING (doc_id)
