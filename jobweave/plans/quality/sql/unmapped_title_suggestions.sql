WITH missed AS (
    SELECT (c.title_core).$ascii_lower AS title_core, count(*) AS postings
    FROM current_records JOIN clean_titles c USING (record_id) JOIN map_title_family USING (record_id)
    WHERE job_title IS NULL AND c.title_core IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, replace(title_core, ' ', '') AS one, replace((job_title).$ascii_lower, ' ', '') AS other,
           [substr(one, place, 2) FOR place IN range(1, length(one))] AS ones,
           [substr(other, place, 2) FOR place IN range(1, length(other))] AS others_,
           coalesce(len(list_intersect(ones, others_)) / nullif(len(list_distinct(ones || others_)), 0), 0) AS similarity
    FROM missed LEFT JOIN title_rules ON true
)
SELECT title_core, postings, if(similarity > 0, job_title, NULL) AS suggested_title,
       if(similarity > 0, job_family_group, NULL) AS suggested_family, similarity
FROM compared
QUALIFY row_number() OVER (PARTITION BY title_core ORDER BY similarity DESC, job_title) = 1
