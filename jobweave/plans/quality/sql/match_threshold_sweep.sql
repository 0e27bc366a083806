WITH pairs AS (
    SELECT a.role_id = b.role_id AS is_true, shared, either
    FROM compared_pairs
    JOIN labelled_postings a ON a.posting_id = posting_id_a JOIN labelled_postings b ON b.posting_id = posting_id_b
), counts AS (
    SELECT threshold_percent,
           (SELECT count(*) FROM labelled_postings a JOIN labelled_postings b USING (role_id)
            WHERE a.posting_id < b.posting_id) AS true_pairs,
           count(*) FILTER (is_true) AS reachable_pairs,
           count(*) FILTER (shared * 100 >= either * threshold_percent) AS predicted_pairs,
           count(*) FILTER (is_true AND shared * 100 >= either * threshold_percent) AS correct_pairs
    FROM (SELECT unnest([50, 60, 70, 80, 90, 100]) AS threshold_percent) LEFT JOIN pairs ON true
    GROUP BY threshold_percent
)
SELECT *, correct_pairs / nullif(predicted_pairs, 0) AS pair_precision, correct_pairs / nullif(true_pairs, 0) AS pair_recall
FROM counts
