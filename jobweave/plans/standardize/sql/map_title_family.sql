WITH found AS (
    SELECT record_id, job_title, job_family_group, 'core' AS matched_in
    FROM clean_titles JOIN title_rules ON contains((title_core).$ascii_lower, (job_title).$ascii_lower)
    UNION ALL
    SELECT record_id, job_title, job_family_group, 'whole'
    FROM normalize_posting_text JOIN title_rules ON contains((title).$ascii_lower, (job_title).$ascii_lower)
)
SELECT record_id, job_title, coalesce(job_family_group, 'unmapped') AS job_family_group, matched_in
FROM distinct_records LEFT JOIN found USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY matched_in, length(job_title) DESC, job_title) = 1
