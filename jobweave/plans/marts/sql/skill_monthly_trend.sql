WITH dated AS (
    SELECT record_id, date_trunc('month', coalesce(posted_date, make_timestamp(epoch_us(first_fetched_at))))::DATE AS month_start
    FROM current_records JOIN parse_posted_dates USING (record_id)
), shares AS (
    SELECT skill, month_start, count(in_description) AS postings, count(*) AS month_postings, postings / month_postings AS share
    FROM dated JOIN (SELECT DISTINCT skill FROM skill_aliases) ON true LEFT JOIN extract_skills USING (record_id, skill)
    GROUP BY skill, month_start
)
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p ON p.skill = s.skill AND p.month_start + INTERVAL 1 MONTH = s.month_start
