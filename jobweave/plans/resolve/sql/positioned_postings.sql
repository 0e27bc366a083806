SELECT p.*, position_id, first_fetched_at
FROM standardize_postings p JOIN resolve_positions USING (posting_id) JOIN current_records USING (posting_id)
