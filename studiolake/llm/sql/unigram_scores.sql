-- uses: lowered_words
-- The add-one unigram model at the root of the suffix tree. A blank stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' ')) AS token FROM lowered_words
), folds AS (
    -- CRC-32 of the id's digits, one bit at a time, with the reflected polynomial 0xEDB88320.
    SELECT doc_id, xor(4294967295, list_reduce(
        list_prepend(4294967295, flatten([
            [(ascii(digit) >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ])),
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
    )) % 7 = 2 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS uses
    FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT sum(uses) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses + 1) + 1 FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
