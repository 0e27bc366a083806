SELECT posting_id, record_id, source_platform, source_posting_id, fetched_at, n.company_name, company_key, title,
       job_title, job_family_group, tier, is_tier_blended, location, salary_type, salary_min, salary_max,
       is_salary_estimated, n.employment_type, channel, posted_date, description
FROM current_records
JOIN normalize_posting_text n USING (record_id)
JOIN record_companies USING (record_id)
JOIN map_title_family USING (record_id)
JOIN infer_tiers USING (record_id)
JOIN parse_locations USING (record_id)
JOIN parse_salaries USING (record_id)
JOIN canonical_channels USING (record_id)
JOIN parse_posted_dates USING (record_id)
JOIN split_field_labels USING (record_id)
