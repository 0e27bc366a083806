SELECT coalesce(p.source_platform, 'all') AS source_platform, coalesce(p.job_family_group, 'all') AS job_family_group,
       coalesce(p.tier, 'all') AS tier, count(*) AS postings, count(DISTINCT company_key) AS companies,
       count(salary_min) AS with_salary
FROM standardize_postings p
GROUP BY CUBE (p.source_platform, p.job_family_group, p.tier)
HAVING postings > 0
