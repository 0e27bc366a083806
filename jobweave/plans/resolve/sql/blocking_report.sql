WITH blocks AS (
    SELECT company_key, job_family_group, count(DISTINCT posting_id) AS postings, count(posting_id_b) AS candidate_pairs
    FROM standardize_postings LEFT JOIN compared_pairs ON posting_id = posting_id_a
    GROUP BY ALL
)
SELECT *, candidate_pairs / nullif(sum(candidate_pairs) OVER (), 0) AS pair_share,
       rank() OVER (ORDER BY candidate_pairs DESC) AS size_rank
FROM blocks
WHERE postings > 1
