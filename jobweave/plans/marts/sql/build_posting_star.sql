WITH names AS (
    SELECT company_key, company_name
    FROM standardize_postings
    GROUP BY company_key, company_name
    QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY count(*) DESC, company_name) = 1
)
SELECT posting_id, company_key, n.company_name, source_platform, job_family_group, tier, min_years AS tier_min_years,
       coalesce(p.location, 'unknown') AS location, posted_date, date_trunc('month', posted_date)::DATE AS posted_month,
       salary_min, salary_max
FROM standardize_postings p JOIN names n USING (company_key) LEFT JOIN tier_rules USING (tier)
