WITH placed AS (
    SELECT * FROM labelled_postings JOIN resolve_positions USING (posting_id)
), audited AS (
    SELECT posting_id, position_id,
           (SELECT count(*) FROM standardize_postings o
            WHERE o.company_key != c.company_key AND o.job_title = c.job_title AND o.tier = c.tier
              AND o.salary_min = c.salary_min) AS lookalikes,
           (SELECT count(*) FROM placed o WHERE o.position_id = c.position_id AND o.role_id != c.role_id) AS wrongly_merged
    FROM placed c
    WHERE is_negative_control
)
SELECT *, wrongly_merged = 0 AS passed FROM audited
