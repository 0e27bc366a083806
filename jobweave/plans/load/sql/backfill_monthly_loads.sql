WITH loads AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS load_month FROM judged_rows
), offers AS (
    SELECT load_month, max({'at': fetched_at, 'id': record_id}) AS offered,
           max(offered) OVER (PARTITION BY posting_id ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM loads
    WHERE reasons = ''
    GROUP BY load_month, posting_id
), intake AS (
    SELECT load_month, count(*) AS rows_read, count(*) FILTER (reasons != '') AS rows_quarantined FROM loads GROUP BY ALL
)
SELECT load_month, rows_read, rows_quarantined, count(offered) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered <= held) AS stale,
       sum(inserted) OVER (ORDER BY load_month)::BIGINT AS table_rows
FROM intake LEFT JOIN offers USING (load_month)
GROUP BY load_month, rows_read, rows_quarantined
