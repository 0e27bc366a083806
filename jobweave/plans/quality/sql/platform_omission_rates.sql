WITH measures AS (
    SELECT source_platform, unnest(['salary_blank_rate', 'posted_at_rate', 'agency_rate']) AS measure,
           unnest([salary_blank_rate, posted_at_rate, agency_rate]) AS assumed_rate, unnest([1, 2, 3]) AS place
    FROM platforms
), observed AS (
    SELECT source_platform, [(salary_text).$clean IS NULL, (posted_at).$clean IS NOT NULL, channel = 'agency'] AS shows
    FROM current_records JOIN canonical_channels USING (record_id)
)
SELECT source_platform, measure, count(shows) AS postings, count(*) FILTER (shows[place]) AS hits,
       hits / nullif(postings, 0) AS observed_rate, assumed_rate
FROM measures LEFT JOIN observed USING (source_platform)
GROUP BY source_platform, measure, assumed_rate
