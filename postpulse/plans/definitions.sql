-- Definitions shared by the SQL files of all queries.
WITH records AS NOT MATERIALIZED (
    SELECT 'post' AS source, *, try(decode(msg_value)) AS utf8 FROM post_messages
    UNION ALL SELECT 'feed', *, try(decode(msg_value)) FROM feed_messages
    UNION ALL SELECT 'comment', *, try(decode(msg_value)) FROM comment_messages
), payloads AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(utf8) AND regexp_matches(utf8, '^\s*\{') THEN utf8 END AS body
    FROM records
), decoded AS NOT MATERIALIZED (
    SELECT *,
        body ->> 'id' AS id,
        body ->> 'title' AS title,
        body ->> 'selftext' AS selftext,
        body ->> 'author' AS author,
        body ->> 'month_key' AS month_key,
        body ->> 'candidate_key' AS candidate_key,
        CASE WHEN regexp_full_match(body ->> 'timestamp',
                                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
             THEN try_strptime(body ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS "timestamp",
        CASE WHEN json_type(body, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN floor((body ->> 'created_utc')::DOUBLE)::BIGINT END AS created_utc,
        CASE WHEN json_type(body, '$.score') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> 'score' AS INT) END AS score,
        CASE WHEN json_type(body, '$.num_comments') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> 'num_comments' AS INT) END AS num_comments
    FROM payloads
), messages AS (
    SELECT *,
        split_part(topic, '_', 2) AS keyword,
        nullif(regexp_extract(topic, '^posts_[^_]+_(.*)$', 1), '') AS community,
        "timestamp"::DATE AS date
    FROM decoded WHERE source = 'post'
), scored AS (
    SELECT *, (
        SELECT coalesce(sum(pol_i) / (count(*) * 10000), 0)
        FROM unnest(regexp_extract_all(lower(title), '\p{L}+')) AS u(word) JOIN lexicon USING (word)
    ) AS sentiment
    FROM messages
), mentions AS (
    SELECT * FROM scored WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY keyword, id ORDER BY appended_at DESC, message_id DESC) = 1
), feed AS (
    SELECT * FROM decoded WHERE source = 'feed'
), comment_versions AS (
    SELECT *, (
        SELECT coalesce(sum(pol_i) / (count(*) * 10000), 0)
        FROM unnest(regexp_extract_all(lower(text), '\p{L}+')) AS u(word) JOIN lexicon USING (word)
    ) AS sentiment
    FROM (
        SELECT *, body ->> 'post_id' AS post_id, body ->> 'parent_id' AS parent_id,
            body ->> 'text' AS text
        FROM decoded WHERE source = 'comment'
    )
), comments AS (
    SELECT * FROM comment_versions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY appended_at DESC, message_id DESC) = 1
), listings AS (
    SELECT *,
        make_timestamp(floor(created_utc)::BIGINT * 1000000) AS created,
        strftime(created, '%Y-%m-%d %H:%M:%S') AS "timestamp",
        strftime(created, '%Y-%m') AS month_key,
        regexp_extract_all(lower(coalesce(title, '')), '\p{L}+') AS title_words,
        [k FOR k IN ['velmor', 'drask'] IF contains(lower(title), k)] AS keywords,
        [k FOR k IN ['economy', 'healthcare', 'education', 'tax'] IF contains(lower(title), k)]
            AS policies
    FROM post_listings
), scored_listings AS (
    SELECT *, (
        SELECT coalesce(sum(pol_i) / (count(*) * 10000), 0)
        FROM unnest(title_words) AS u(word) JOIN lexicon USING (word)
    ) AS sentiment
    FROM listings
), posts AS (
    SELECT * FROM scored_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) = 1
)
