WITH arrivals AS (
    SELECT source_platform, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS load_month,
           floor((epoch_us(loaded_at) - epoch_us(fetched_at)) / 1e6)::BIGINT AS delay,
           EXISTS (SELECT 1 FROM valid_records o
                   WHERE o.posting_id = r.posting_id AND o.fetched_at > r.fetched_at AND o.loaded_at < r.loaded_at) AS is_outdated
    FROM valid_records r
)
SELECT source_platform, load_month, count(*) AS records, count(*) FILTER (delay > 86400) AS late_records,
       max(delay) AS max_delay_seconds, count(*) FILTER (is_outdated) AS outdated_records
FROM arrivals
GROUP BY ALL
