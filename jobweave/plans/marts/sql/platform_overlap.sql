WITH carried AS (
    SELECT position_id, source_platform, min(first_fetched_at) AS since FROM positioned_postings GROUP BY ALL
)
SELECT x.source_platform AS platform_a, y.source_platform AS platform_b, count(a.since) AS positions_a,
       count(b.since) AS shared_positions, count(*) FILTER (a.since < b.since) AS a_first,
       shared_positions / nullif(positions_a, 0) AS overlap_share
FROM platforms x JOIN platforms y ON x.source_platform != y.source_platform
LEFT JOIN carried a ON a.source_platform = x.source_platform
LEFT JOIN carried b ON b.source_platform = y.source_platform AND b.position_id = a.position_id
GROUP BY platform_a, platform_b
