WITH placed AS (
    SELECT *, (title).$ascii_lower AS title_key FROM labelled_postings JOIN resolve_positions USING (posting_id)
), pairs AS (
    SELECT a.role_id = b.role_id AS is_true,
           [a.position_id = b.position_id, a.company_key = b.company_key AND a.title_key = b.title_key,
            (a.job_title, a.salary_min, a.salary_max) IS NOT DISTINCT FROM (b.job_title, b.salary_min, b.salary_max)] AS together
    FROM placed a JOIN placed b ON a.posting_id < b.posting_id
)
SELECT method, (SELECT count(*) FROM placed) AS labelled_postings, count(*) FILTER (is_true) AS true_pairs,
       count(*) FILTER (together[place]) AS predicted_pairs, count(*) FILTER (is_true AND together[place]) AS correct_pairs,
       correct_pairs / nullif(predicted_pairs, 0) AS pair_precision, correct_pairs / nullif(true_pairs, 0) AS pair_recall,
       2 * correct_pairs / nullif(predicted_pairs + true_pairs, 0) AS f1
FROM (VALUES ('resolved', 1), ('company_title', 2), ('title_salary', 3)) methods(method, place) LEFT JOIN pairs ON true
GROUP BY method
