WITH mentions AS (
    SELECT posting_id, skill, count(*) OVER (PARTITION BY skill) AS postings
    FROM current_records JOIN extract_skills USING (record_id)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings_both, a.postings AS postings_a, b.postings AS postings_b,
       count(*) * (SELECT count(*) FROM current_records) / (a.postings * b.postings) AS lift
FROM mentions a JOIN mentions b USING (posting_id)
WHERE a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
