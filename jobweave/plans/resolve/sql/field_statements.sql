SELECT position_id,
       unnest(['salary_min', 'salary_max', 'salary_type', 'tier', 'location', 'employment_type']) AS field,
       unnest([if(is_salary_estimated, NULL, salary_min::VARCHAR), if(is_salary_estimated, NULL, salary_max::VARCHAR),
               salary_type, nullif(tier, 'unknown'), location, employment_type]) AS value
FROM positioned_postings
