SELECT p.*, role_id, is_negative_control, l.job_family_group AS family_label, l.tier AS tier_label
FROM standardize_postings p JOIN posting_labels l USING (source_platform, source_posting_id)
