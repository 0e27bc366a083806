SELECT message_id, m.source_platform, status,
       arg_min(value, place) FILTER (field = 'source_posting_id') AS source_posting_id,
       arg_min(value, place) FILTER (field = 'company_name') AS company_name,
       arg_min(value, place) FILTER (field = 'raw_title') AS raw_title,
       arg_min(value, place) FILTER (field = 'location_raw') AS location_raw,
       arg_min(value, place) FILTER (field = 'salary_text') AS salary_text,
       arg_min(value, place) FILTER (field = 'employment_type') AS employment_type,
       arg_min(value, place) FILTER (field = 'agency') AS agency,
       arg_min(value, place) FILTER (field = 'posted_at') AS posted_at,
       arg_min(value, place) FILTER (field = 'description_raw') AS description_raw,
       arg_min(value, place) FILTER (field = 'requirements_raw') AS requirements_raw,
       arg_min(value, place) FILTER (field = 'preferred_raw') AS preferred_raw
FROM feed_messages m LEFT JOIN feed_entries USING (message_id)
GROUP BY ALL
