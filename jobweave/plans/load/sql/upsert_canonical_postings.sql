WITH sides AS (
    SELECT posting_id, bool_or(is_earlier) AS was_stored, bool_or(NOT is_earlier) AS was_offered,
           arg_max(is_earlier, (fetched_at, record_id)) AS stored_wins
    FROM (SELECT *, epoch_us(loaded_at) < epoch_us(TIMESTAMP '2026-07-01') AS is_earlier FROM valid_records)
    GROUP BY ALL
)
SELECT posting_id, record_id, fetched_at, title, salary_min, salary_max,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN NOT was_offered THEN 'untouched'
            WHEN stored_wins THEN 'stale' ELSE 'updated' END AS action
FROM standardize_postings JOIN sides USING (posting_id)
