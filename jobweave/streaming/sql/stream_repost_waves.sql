WITH seen AS (
    SELECT company_key, (title).$ascii_lower AS title_key, posting_id, source_platform, fetched_at,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY company_key, title_key ORDER BY fetched_at) AS gap
    FROM valid_records JOIN normalize_posting_text USING (record_id) JOIN record_companies USING (record_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1209600000000) OVER (PARTITION BY company_key, title_key ORDER BY fetched_at) AS wave
    FROM seen
)
SELECT company_key, title_key, min(fetched_at) AS wave_start, max(fetched_at) AS wave_end,
       count(DISTINCT posting_id) AS postings, count(DISTINCT source_platform) AS platform_count
FROM numbered
GROUP BY company_key, title_key, wave
