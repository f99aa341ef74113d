WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, list(word) OVER ahead AS following
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), grams AS (
    SELECT doc_id, n, place, following[:n] AS gram
    FROM places, (VALUES (3), (5), (7), (10)) AS lengths(n)
    WHERE len(following) >= n
), covered AS (
    SELECT DISTINCT doc_id, n, unnest(range(place, place + n)), length(unnest(gram)) AS chars
    FROM (FROM grams QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)
), dup_lines AS (
    SELECT doc_id, count(*) - 1 AS repeats,
           length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line HAVING chars > 0
), counts AS (
    SELECT doc_id, coalesce(COLUMNS(* EXCLUDE (doc_id)), 0)::BIGINT AS '\0'
    FROM (SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
                 len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols FROM texts)
    LEFT JOIN (SELECT doc_id, sum(repeats) AS n_dup_lines, sum(repeats * chars) AS dup_line_chars
               FROM dup_lines GROUP BY 1) USING (doc_id)
    LEFT JOIN (SELECT doc_id, count(*) FILTER (n = 3) AS n_repeat_words,
                      sum(chars) FILTER (n = 5) AS dup_5gram_chars,
                      sum(chars) FILTER (n = 7) AS dup_7gram_chars,
                      sum(chars) FILTER (n = 10) AS dup_10gram_chars
               FROM covered GROUP BY 1) USING (doc_id)
), reasons AS (
    SELECT *, CASE WHEN n_words < 50 THEN 'too_short'
                   WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words'
                   WHEN 100 * dup_line_chars > 30 * word_chars THEN 'repeated_lines'
                   WHEN 100 * dup_5gram_chars > 50 * word_chars THEN 'repeated_5grams'
                   WHEN 100 * dup_7gram_chars > 47 * word_chars THEN 'repeated_7grams'
                   WHEN 100 * dup_10gram_chars > 45 * word_chars THEN 'repeated_10grams'
                   WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END AS reason
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, reason IS NULL AS kept,
       reason, dup_line_chars, dup_5gram_chars, dup_7gram_chars, dup_10gram_chars
FROM reasons
