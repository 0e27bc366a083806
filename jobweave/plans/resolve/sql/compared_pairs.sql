WITH described AS (
    SELECT posting_id, company_key, job_family_group, tier,
           list_distinct([s FOR s IN string_split(replace((description).$ascii_lower, ' ', ''), '。') IF s != '']) AS sentences
    FROM standardize_postings
)
SELECT a.posting_id AS posting_id_a, b.posting_id AS posting_id_b,
       len(list_intersect(a.sentences, b.sentences)) AS shared,
       nullif(len(a.sentences) + len(b.sentences) - shared, 0) AS either
FROM described a JOIN described b USING (company_key, job_family_group)
WHERE a.posting_id < b.posting_id AND (a.tier = b.tier OR 'unknown' IN (a.tier, b.tier))
