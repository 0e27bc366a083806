SELECT posting_id, record_id, fetched_at, company_key, title, job_family_group, tier, location, salary_min, salary_max
FROM standardize_postings
