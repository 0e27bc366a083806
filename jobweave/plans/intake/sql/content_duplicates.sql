SELECT posting_id,
       first_value(posting_id) OVER (content ORDER BY first_fetched_at, posting_id) AS kept_posting_id,
       count(*) OVER content AS group_size,
       posting_id = kept_posting_id AS is_kept
FROM current_records JOIN normalize_posting_text n USING (record_id) JOIN split_field_labels USING (record_id)
WINDOW content AS (
    PARTITION BY source_platform, n.company_name, title, n.salary_text, location_text, description, requirements, preferred)
QUALIFY group_size > 1
