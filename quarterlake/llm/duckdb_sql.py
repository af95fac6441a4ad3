"""DuckDB reference queries for the exact parts of the corpus jobs. Tests compare job output against these."""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# DuckDB has no CRC-32 function, so the fold is computed bit by bit with the reflected polynomial 0xEDB88320.
UNIGRAM_SCORES_SQL = r"""
WITH id_bits AS (
    SELECT doc_id, text, flatten(list_transform(string_split(doc_id::VARCHAR, ''),
           lambda digit: list_transform(range(8), lambda place: (ascii(digit)::BIGINT >> place) & 1))) AS bits
    FROM documents
), folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
           xor(list_reduce(bits, lambda crc, fed: xor(crc >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295),
               4294967295) % 10 = 0 AS held_out
    FROM id_bits
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE)
                 / (SELECT coalesce(sum(seen), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
