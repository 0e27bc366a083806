SELECT coalesce(routed_to, 'all') AS folder, count(*) AS row_count, count(DISTINCT record_id) AS records,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT *, if(source_platform IN (SELECT source_platform FROM platforms), source_platform, 'unlisted') AS routed_to
      FROM raw_postings)
GROUP BY ROLLUP (routed_to)
