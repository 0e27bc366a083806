WITH texts AS (
    SELECT record_id, unnest(['description', 'requirements', 'preferred']) AS field,
           (unnest([description, requirements, preferred])).$ascii_lower AS body
    FROM split_field_labels
), occurring AS MATERIALIZED (
    SELECT * FROM texts JOIN skill_aliases ON contains(body, spelling)
)
SELECT record_id, skill,
       bool_or(field = 'description') AS in_description,
       bool_or(field = 'requirements') AS in_requirements,
       bool_or(field = 'preferred') AS in_preferred
FROM occurring
WHERE regexp_matches(body, '(^|[^a-z0-9])' || regexp_escape(spelling) || '([^a-z0-9]|$)')
GROUP BY ALL
