WITH marks AS (
    SELECT listing_id, trim(split_part((agency).$clean, '(', 1), ' ').$ascii_lower AS via,
           trim(regexp_extract((posting_id).$clean, '/(.*)', 1), ' ') AS mark
    FROM collected_listings
), copies AS (
    SELECT listing_id, regexp_extract(mark[:-9], '\d+') AS origin_id, try_strptime(mark[-8:], '%Y%m%d')::DATE AS copied_on,
           (SELECT min(source_platform) FROM platforms WHERE list_contains(aliases, via)) AS origin_platform
    FROM marks
    WHERE regexp_full_match(mark, '\d+_\d{8}|[A-Za-z]+-\d{9,}')
), origins AS (
    SELECT * FROM listing_platforms JOIN repair_source_ids USING (listing_id)
)
SELECT c.*, min(o.listing_id) AS origin_listing_id
FROM copies c
LEFT JOIN origins o ON o.source_platform = origin_platform AND o.source_posting_id = origin_id AND o.listing_id != c.listing_id
WHERE year(copied_on) BETWEEN 2000 AND 2099
GROUP BY ALL
