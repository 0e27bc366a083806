SELECT record_id,
       (r.company_name).$clean AS company_name,
       (r.raw_title).$clean AS title,
       (r.salary_text).$clean AS salary_text,
       (r.employment_type).$clean AS employment_type,
       (r.description_raw).$clean AS description_text
FROM distinct_records r
