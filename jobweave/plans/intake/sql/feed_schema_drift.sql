SELECT source_platform, key AS source_key, field, count(*) AS messages, count(*) FILTER (value IS NULL) AS null_values,
       count(*) / any_value(total) AS share, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM feed_entries
JOIN (SELECT source_platform, count(*) AS total FROM feed_messages WHERE status = 'mapped' GROUP BY ALL) USING (source_platform)
GROUP BY ALL
