SELECT min(posting_id) AS first_posting_id, company_key, (title).$ascii_lower AS title_key, salary_min, salary_max,
       count(*) AS postings, count(DISTINCT source_platform) AS platform_count,
       string_agg(DISTINCT source_platform, ',' ORDER BY source_platform) AS platform_list
FROM standardize_postings
WHERE salary_min IS NOT NULL
GROUP BY ALL
HAVING platform_count > 1
