-- Each analyst's trailing conversions per product, on every day worked.
-- uses: attempt_facts
SELECT
    email_norm AS email, planning_cluster, day AS call_date,
    count(*) FILTER (is_connect = 1 AND day - call_date < 30) AS connects_30d,
    count(*) FILTER (is_connect * is_opp = 1 AND day - call_date < 30) AS opps_30d,
    count(*) FILTER (is_connect = 1) AS connects_90d,
    count(*) FILTER (is_connect * is_opp = 1) AS opps_90d,
    0.6 * opps_90d / greatest(connects_90d, 1) + 0.4 * opps_30d / greatest(connects_30d, 1)
        AS blended_rate
FROM (SELECT DISTINCT email_norm, planning_cluster, call_date AS day FROM attempt_facts)
JOIN attempt_facts USING (email_norm, planning_cluster)
WHERE planning_cluster <> 'Manual' AND day - attempt_facts.call_date BETWEEN 0 AND 89
GROUP BY 1, 2, 3
