SELECT listing_id AS record_id, company AS company_name, title AS raw_title, agency, employment_type,
       required_experience_summary AS requirements_raw,
       '' AS salary_text, '' AS location_raw, '' AS description_raw, '' AS preferred_raw
FROM collected_listings
