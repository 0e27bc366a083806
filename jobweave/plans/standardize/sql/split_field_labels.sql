WITH cleaned AS (
    SELECT record_id, (location_raw).$clean AS l, (description_raw).$clean AS d,
           (requirements_raw).$clean AS r, (preferred_raw).$clean AS p
    FROM distinct_records
)
SELECT record_id,
       nullif(regexp_extract(l, '^(勤務地|勤務地・エリア) ?:', 1), '') AS location_label,
       nullif(regexp_replace(l, '^(勤務地|勤務地・エリア) ?: ?', ''), '') AS location_text,
       nullif(regexp_extract(d, '^(職務内容|仕事内容) ?:', 1), '') AS description_label,
       nullif(regexp_replace(d, '^(職務内容|仕事内容) ?: ?', ''), '') AS description,
       nullif(regexp_extract(r, '^(必須要件|応募資格) ?:', 1), '') AS requirements_label,
       nullif(regexp_replace(r, '^(必須要件|応募資格) ?: ?', ''), '') AS requirements,
       nullif(regexp_extract(p, '^(歓迎要件|尚可条件|求める経験・スキル) ?:', 1), '') AS preferred_label,
       nullif(regexp_replace(p, '^(歓迎要件|尚可条件|求める経験・スキル) ?: ?', ''), '') AS preferred
FROM cleaned
