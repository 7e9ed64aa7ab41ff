-- A join of all windows. Overlapping windows on one diagonal are one verbatim match.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, item_id, width, unnest(list_transform(range(len(words) - width + 1),
        lambda i: {'item_word': i, 'run': array_to_string(words[i + 1:i + width], ' ')}), recursive := true)
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, unnest(list_transform(range(len(words) - width + 1),
        lambda i: {'doc_word': i, 'run': array_to_string(words[i + 1:i + width], ' ')}), recursive := true)
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), occurrences AS (
    SELECT *, doc_word - item_word AS diagonal, doc_word - row_number() OVER (
        PARTITION BY doc_id, item, doc_word - item_word ORDER BY doc_word) AS island
    FROM doc_windows JOIN item_windows USING (run)
), matches AS (
    SELECT doc_id, item_id, min(doc_word) AS start, max(doc_word + width) AS stop
    FROM occurrences GROUP BY doc_id, item, item_id, diagonal, island
), found AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, stop))))) AS n_hit,
        list_sort(list_distinct(list(item_id))) AS ids, max(stop - start) AS longest,
        first(start ORDER BY stop - start DESC, start) AS longest_at
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match,
    longest_at AS longest_match_at
FROM docs LEFT JOIN found USING (doc_id)
