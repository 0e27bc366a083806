SELECT DISTINCT *,
       CASE WHEN source_platform NOT IN (SELECT source_platform FROM platforms) THEN 'unknown_platform'
            WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN 'mapped'
            ELSE 'malformed' END AS status
FROM platform_feeds
