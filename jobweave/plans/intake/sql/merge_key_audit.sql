WITH contents AS (
    SELECT source_platform, posting_id, fetched_at = max(fetched_at) OVER (PARTITION BY posting_id) AS is_newest,
           [company_name, raw_title, location_raw, salary_text, employment_type, agency, posted_at,
            description_raw, requirements_raw, preferred_raw] AS content
    FROM judged_rows
    WHERE reasons = ''
), ids AS (
    SELECT source_platform, posting_id, count(*) AS copies, count(DISTINCT content) AS versions,
           count(DISTINCT content) FILTER (is_newest) AS newest_versions
    FROM contents
    GROUP BY ALL
)
SELECT source_platform, coalesce(sum(copies), 0)::BIGINT AS row_count, count(posting_id) AS posting_ids,
       count(*) FILTER (copies > 1) AS repeated_ids, count(*) FILTER (versions > 1) AS conflicting_ids,
       count(*) FILTER (newest_versions > 1) AS tied_ids, repeated_ids = 0 AS is_unique
FROM platforms LEFT JOIN ids USING (source_platform)
GROUP BY source_platform
