WITH blocked AS (
    SELECT company_name, (company_name).$clean AS cleaned,
           coalesce(nullif(regexp_replace(regexp_replace((cleaned).$ascii_lower, '[ ・]', '', 'g'),
                                          '株式会社|有限会社|合同会社|\([株有同]\)', '', 'g'), ''), cleaned) AS company_key
    FROM blocked_companies
), sightings AS (
    SELECT r.company_name AS written, company_key, loaded_at FROM raw_postings r JOIN record_companies USING (record_id)
)
SELECT company_name, count(*) FILTER (written = company_name) AS exact_rows, count(written) AS key_rows,
       min(loaded_at) AS first_loaded_at, key_rows = 0 AS passed
FROM blocked LEFT JOIN sightings USING (company_key)
GROUP BY company_name
