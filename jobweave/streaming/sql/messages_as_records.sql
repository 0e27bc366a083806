SELECT message_id AS record_id, * FROM ingest_platform_feeds WHERE status = 'mapped'
