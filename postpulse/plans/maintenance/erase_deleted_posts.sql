WITH deleted AS (
    SELECT id, true AS gone FROM messages WHERE author = 'None'
    UNION SELECT id, true FROM post_listings WHERE author IS NULL
), cleaned AS (
    SELECT *, if(gone, 'None', author) AS new_author,
        if(gone AND selftext != '', '[deleted]', selftext) AS new_body
    FROM scored LEFT JOIN deleted USING (id)
)
SELECT message_id, community, keyword, id, new_author AS author, new_body AS selftext, sentiment,
    new_author IS DISTINCT FROM cleaned.author OR new_body IS DISTINCT FROM cleaned.selftext AS erased
FROM cleaned
