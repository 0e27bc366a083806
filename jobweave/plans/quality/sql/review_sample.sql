SELECT posting_id, job_family_group, source_platform, company_name, title, count(*) OVER stratum AS stratum_postings,
       stratum_postings / least(stratum_postings, 10) AS weight
FROM standardize_postings
WINDOW stratum AS (PARTITION BY job_family_group, source_platform)
QUALIFY row_number() OVER (stratum ORDER BY posting_id) <= 10
