WITH RECURSIVE spellings AS (
    SELECT location, unnest(aliases) AS spelling FROM places
), taken(record_id, step, location, rest) AS (
    SELECT record_id, 0, NULL::VARCHAR, (location_text).$ascii_lower FROM split_field_labels
    UNION ALL
    SELECT record_id, step + 1, s.location, substr(rest, strpos(rest, spelling) + length(spelling))
    FROM taken JOIN spellings s ON contains(rest, spelling)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY strpos(rest, spelling), length(spelling) DESC) = 1
)
SELECT record_id,
       max(t.location) FILTER (step = 1) AS location,
       count(DISTINCT t.location)::INTEGER AS places_named,
       count(*) FILTER (t.location = 'フルリモート') > 0 AS is_full_remote
FROM taken t
GROUP BY record_id
