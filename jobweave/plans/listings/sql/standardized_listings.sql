-- with listings_as_records as distinct_records
SELECT listing_id, nullif(l.case_id, '') AS case_id, company_key, source_platform, source_posting_id, n.title,
       try_cast(regexp_extract(replace((salary_min_man_yen).$clean, ',', ''), '^(\d{1,9})(\.0)?$', 1) AS BIGINT) AS salary_min,
       try_cast(regexp_extract(replace((salary_max_man_yen).$clean, ',', ''), '^(\d{1,9})(\.0)?$', 1) AS BIGINT) AS salary_max,
       p.salary_type, channel, tier, nullif(l.notes, '') AS notes
FROM collected_listings l
JOIN listing_platforms USING (listing_id)
JOIN repair_source_ids USING (listing_id)
JOIN listing_pay_types p USING (listing_id)
JOIN normalize_posting_text n ON n.record_id = listing_id
JOIN record_companies USING (record_id)
JOIN canonical_channels USING (record_id)
JOIN infer_tiers USING (record_id)
