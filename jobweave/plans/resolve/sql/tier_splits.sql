SELECT company_key, job_title, tier, count(*) OVER (PARTITION BY company_key, job_title) AS tier_count,
       count(*) AS postings, count(*) FILTER (is_tier_blended) AS blended_postings,
       min(salary_min) AS lowest_salary, max(salary_max) AS highest_salary
FROM standardize_postings
WHERE job_title IS NOT NULL AND tier != 'unknown'
GROUP BY company_key, job_title, tier
QUALIFY tier_count > 1
