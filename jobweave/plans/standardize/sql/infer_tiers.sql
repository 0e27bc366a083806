WITH listed AS (
    SELECT record_id,
           regexp_extract_all(regexp_replace(requirements, '[0-9.]+', '<\0', 'g'),
                              '<(\d\d?)(?:[〜~]<\d\d?)?年(?:以上|程度|目安)', 1) AS numbers
    FROM split_field_labels
), mentions AS (
    SELECT record_id, unnest(numbers)::INTEGER AS years, generate_subscripts(numbers, 1) AS place FROM listed
), tiered AS (
    SELECT *, (SELECT arg_max(tier, min_years) FROM tier_rules WHERE min_years <= years) AS reached FROM mentions
)
SELECT record_id,
       max(years) FILTER (place = 1) AS required_years,
       coalesce(max(reached) FILTER (place = 1), 'unknown') AS tier,
       count(DISTINCT reached) > 1 AS is_tier_blended
FROM listed LEFT JOIN tiered USING (record_id)
GROUP BY record_id
