SELECT message_id, id, title,
    regexp_replace(replace(text, chr(10), ' '), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS clean_text
FROM comment_versions
WHERE text IS NOT NULL AND title IS NOT NULL
