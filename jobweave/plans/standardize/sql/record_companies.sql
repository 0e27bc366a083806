SELECT record_id, company_name,
       coalesce(nullif(regexp_replace(regexp_replace((company_name).$ascii_lower, '[ ・]', '', 'g'),
                                      '株式会社|有限会社|合同会社|\([株有同]\)', '', 'g'), ''),
                company_name) AS company_key
FROM normalize_posting_text
