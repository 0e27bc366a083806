SELECT *,
       min(fetched_at) OVER (PARTITION BY posting_id) AS first_fetched_at,
       count(*) OVER (PARTITION BY posting_id) AS records
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY fetched_at DESC, record_id DESC) = 1
