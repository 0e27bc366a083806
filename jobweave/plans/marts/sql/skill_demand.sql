WITH mentions AS (
    SELECT skill, position_id,
           contains(description_raw, skill) OR contains(requirements_raw, skill) OR contains(preferred_raw, skill) AS is_exact
    FROM current_records JOIN extract_skills USING (record_id) JOIN resolve_positions USING (posting_id)
)
SELECT skill, count(*) FILTER (is_exact) AS exact_postings, count(position_id) AS postings,
       count(DISTINCT position_id) AS positions,
       positions / (SELECT nullif(count(DISTINCT position_id), 0) FROM resolve_positions) AS position_share,
       rank() OVER (ORDER BY positions DESC)::INTEGER AS demand_rank
FROM (SELECT DISTINCT skill FROM skill_aliases) LEFT JOIN mentions USING (skill)
GROUP BY skill
