WITH texts AS (
    SELECT source_platform, unnest(['location_raw', 'description_raw', 'requirements_raw', 'preferred_raw']) AS field,
           unnest([location_raw, description_raw, requirements_raw, preferred_raw]) AS written,
           unnest([location_label, description_label, requirements_label, preferred_label]) AS known_label
    FROM current_records JOIN split_field_labels USING (record_id)
), labelled AS (
    SELECT *, nullif(regexp_extract(body, '^([\p{L}・]+) ?:', 1), '') AS label
    FROM (SELECT *, (written).$clean AS body FROM texts)
    WHERE body IS NOT NULL
)
SELECT source_platform, field, label, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY source_platform, field) AS share,
       if(label IS NULL, NULL, count(known_label) > 0) AS is_known
FROM labelled
GROUP BY source_platform, field, label
