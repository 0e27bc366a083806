WITH written AS (
    SELECT record_id, fetched_at, (posted_at).$clean AS day_text, regexp_extract_all(day_text, '\d+') AS ymd
    FROM distinct_records
)
SELECT record_id,
       if(regexp_full_match(day_text, '\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|年\d\d?月\d\d?日)') AND ymd[1] >= '1900',
          try_cast(array_to_string(ymd, '-') AS DATE), NULL) AS posted_date,
       CASE WHEN day_text IS NULL THEN 'missing' WHEN posted_date IS NULL THEN 'invalid' ELSE 'parsed' END AS date_status,
       (make_timestamp(epoch_us(fetched_at))::DATE - posted_date)::INTEGER AS age_days
FROM written
