-- with messages_as_records as distinct_records
SELECT message_id, r.source_platform, received_at, sha256(r.source_platform || source_posting_id) AS posting_id,
       company_key, title, job_family_group, salary_min, salary_max
FROM distinct_records r
JOIN feed_messages USING (message_id)
JOIN normalize_posting_text USING (record_id)
JOIN record_companies USING (record_id)
JOIN map_title_family USING (record_id)
JOIN parse_salaries USING (record_id)
WHERE (source_posting_id).$clean IS NOT NULL AND company_key IS NOT NULL AND title IS NOT NULL
