WITH evidence AS (
    SELECT posting_id, location, salary_min, coalesce(salary_max, salary_min) AS salary_top,
           replace((title_core).$ascii_lower, ' ', '') AS core,
           list_distinct([substr(core, place, 2) FOR place IN range(1, length(core))]) AS bigrams
    FROM standardize_postings JOIN clean_titles USING (record_id)
)
SELECT posting_id_a, posting_id_b, shared / either AS text_similarity,
       coalesce(len(list_intersect(a.bigrams, b.bigrams)) / nullif(len(list_distinct(a.bigrams || b.bigrams)), 0), 0) AS title_similarity,
       a.location = b.location AS same_location,
       a.salary_min <= b.salary_top AND b.salary_min <= a.salary_top AS salary_overlap
FROM compared_pairs JOIN evidence a ON a.posting_id = posting_id_a JOIN evidence b ON b.posting_id = posting_id_b
WHERE shared * 5 >= either * 3
