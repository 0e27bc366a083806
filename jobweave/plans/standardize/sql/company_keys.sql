SELECT r.company_name, company_key, count(*) AS row_count, count(*) OVER (PARTITION BY company_key) AS spellings
FROM raw_postings r JOIN record_companies USING (record_id)
WHERE company_key IS NOT NULL
GROUP BY r.company_name, company_key
