SELECT role_id, posting_id, source_platform, job_family_group, title, tier, company, location,
       try_cast(regexp_extract(m.salary_min, '^(\d{1,9})(\.0)?$', 1) AS BIGINT) AS salary_min,
       try_cast(regexp_extract(m.salary_max, '^(\d{1,9})(\.0)?$', 1) AS BIGINT) AS salary_max,
       salary_type,
       CASE m.is_negative_control WHEN 'True' THEN true WHEN 'False' THEN false END AS is_negative_control,
       CASE m.tier_blended WHEN 'True' THEN true WHEN 'False' THEN false END AS tier_blended,
       CASE m.coverage_gap_applied WHEN 'True' THEN true WHEN 'False' THEN false END AS coverage_gap_applied
FROM (SELECT nullif(COLUMNS(*), '') FROM advert_manifest) m
