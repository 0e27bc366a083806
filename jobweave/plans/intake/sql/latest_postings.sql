SELECT posting_id, source_platform, source_posting_id, record_id, fetched_at, first_fetched_at, records
FROM current_records
