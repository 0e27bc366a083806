SELECT bool_and(c.passed) AS passed,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT c.passed), '') AS failed_checks,
       max(observed::BIGINT) FILTER (check_name = 'row_count') AS row_count,
       max(observed::BIGINT) FILTER (check_name = 'distinct_companies') AS distinct_companies,
       max(observed::BIGINT) FILTER (check_name = 'tier_exceptions') AS tier_exceptions,
       max(observed::BIGINT) FILTER (check_name = 'tier_blended') AS tier_blended,
       max(observed::BIGINT) FILTER (check_name = 'negative_controls') AS negative_controls
FROM coverage_checks c
