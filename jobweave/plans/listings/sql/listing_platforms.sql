SELECT listing_id, platform_name, min(source_platform) AS source_platform
FROM (SELECT listing_id, nullif(trim(split_part((platform).$clean, '(', 1), ' ').$ascii_lower, '') AS platform_name
      FROM collected_listings)
LEFT JOIN platforms ON list_contains(aliases, platform_name)
GROUP BY ALL
