WITH known AS (
    SELECT position_id, unnest(['job_title', 'tier', 'location']) AS field,
           unnest([job_title, nullif(tier, 'unknown'), location]) AS value
    FROM positioned_postings
), commonest AS (
    SELECT position_id, field, value
    FROM known
    WHERE value IS NOT NULL
    GROUP BY position_id, field, value
    QUALIFY row_number() OVER (PARTITION BY position_id, field ORDER BY count(*) DESC, value) = 1
), salaries AS (
    SELECT position_id, salary_min, salary_max, posting_id AS salary_posting_id
    FROM positioned_postings
    WHERE salary_min IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY position_id ORDER BY is_salary_estimated, salary_max IS NULL, fetched_at DESC, posting_id) = 1
), totals AS (
    SELECT position_id, count(*) AS postings, count(DISTINCT source_platform) AS platform_count, company_key,
           job_family_group, min(posted_date) AS first_posted_date
    FROM positioned_postings
    GROUP BY ALL
)
SELECT t.* EXCLUDE (first_posted_date),
       (SELECT value FROM commonest c WHERE c.position_id = t.position_id AND field = 'job_title') AS job_title,
       coalesce((SELECT value FROM commonest c WHERE c.position_id = t.position_id AND field = 'tier'), 'unknown') AS tier,
       (SELECT value FROM commonest c WHERE c.position_id = t.position_id AND field = 'location') AS location,
       salary_min, salary_max, salary_posting_id, first_posted_date
FROM totals t LEFT JOIN salaries USING (position_id)
