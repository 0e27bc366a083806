SELECT *,
       sha256(source_platform || source_posting_id) AS posting_id,
       concat_ws(',',
           if(source_platform NOT IN (SELECT source_platform FROM platforms), 'unknown_platform', NULL),
           if((source_posting_id).$clean IS NULL, 'missing_source_id', NULL),
           if((company_name).$clean IS NULL, 'missing_company', NULL),
           if((raw_title).$clean IS NULL, 'missing_title', NULL)) AS reasons
FROM raw_postings
