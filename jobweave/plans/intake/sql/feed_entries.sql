WITH entries AS (
    SELECT message_id, source_platform, received_at,
           unnest(map_entries(if(status = 'mapped', payload, NULL)::JSON::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM feed_messages
), mapping AS (
    SELECT source_platform, unnest(feed_fields, recursive := true), generate_subscripts(feed_fields, 1) AS place
    FROM platforms
)
SELECT e.*, field, place
FROM entries e LEFT JOIN mapping m ON m.source_platform = e.source_platform AND m.source_key = e.key
