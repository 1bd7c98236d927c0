WITH texts AS {{document_words}},
windows AS (
    SELECT doc_id, place, words[place:place + 4] AS phrase
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM windows) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, ifnull(copies, 0) AS n_dup_lines,
       ifnull(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
