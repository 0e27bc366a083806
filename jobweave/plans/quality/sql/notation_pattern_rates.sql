WITH observed AS (
    SELECT source_platform,
           unnest(['title_brackets', 'title_tail', 'company_width', 'blended_tier', 'monthly_pay_only',
                   'pay_in_description', 'unlabelled_description']) AS pattern,
           unnest([contains(title, '【'), contains(title, '◆'), (r.company_name).$nfkc != r.company_name, is_tier_blended,
                   salary_source = 'monthly', salary_source = 'description',
                   description IS NOT NULL AND description_label IS NULL]) AS shows
    FROM current_records r JOIN normalize_posting_text USING (record_id) JOIN infer_tiers USING (record_id)
    JOIN parse_salaries USING (record_id) JOIN split_field_labels USING (record_id)
)
SELECT source_platform, pattern, count(*) AS postings, count(*) FILTER (shows) AS hits, hits / postings AS rate
FROM observed
GROUP BY source_platform, pattern
