WITH tests AS (
    SELECT unnest(names) AS test_name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['unique_posting_id', 'not_null_company_key', 'not_null_location', 'not_null_employment_type',
                  'accepted_employment_type', 'known_job_family', 'known_tier', 'salary_floor', 'posted_before_fetched'] AS names)
), outcomes AS (
    SELECT posting_id,
           [count(*) OVER (PARTITION BY posting_id) > 1, company_key IS NULL, location IS NULL, employment_type IS NULL,
            employment_type != '正社員', job_family_group NOT IN (SELECT job_family_group FROM title_rules),
            tier NOT IN (SELECT tier FROM tier_rules), salary_min < 300,
            posted_date > make_timestamp(epoch_us(fetched_at))::DATE] AS fails
    FROM standardize_postings
)
SELECT test_name, count(posting_id) AS rows_tested, count(*) FILTER (fails[place]) AS failures, failures = 0 AS passed,
       min(posting_id) FILTER (fails[place]) AS example_posting_id
FROM tests LEFT JOIN outcomes ON true
GROUP BY test_name
