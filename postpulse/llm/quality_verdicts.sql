WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(len(words) - 4),
        lambda i: {'start': i, 'run': array_to_string(words[i + 1:i + 5], ' ')}), recursive := true)
    FROM docs
), covered AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated FROM covered GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * n_symbols <= 20 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_dup_lines <= 60 * n_lines AND 100 * n_non_letters <= 60 * word_chars
        AND 100 * n_capitals <= 50 * word_chars AS kept
FROM measured
