WITH marked AS (
    SELECT posting_id, record_id, fetched_at, title, salary_min, salary_max,
           (title, salary_min, salary_max) IS DISTINCT FROM lag((title, salary_min, salary_max))
               OVER (PARTITION BY posting_id ORDER BY fetched_at, record_id) AS is_edit
    FROM valid_records JOIN normalize_posting_text USING (record_id) JOIN parse_salaries USING (record_id)
), versioned AS (
    SELECT *, sum(is_edit::INTEGER) OVER (PARTITION BY posting_id ORDER BY fetched_at, record_id)::INTEGER AS version
    FROM marked
)
SELECT posting_id, version, title, salary_min, salary_max, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY posting_id ORDER BY version) AS valid_to, count(*) AS records
FROM versioned
GROUP BY posting_id, version, title, salary_min, salary_max
