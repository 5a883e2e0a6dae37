-- The facts of known analysts in the 90 days to the scoring date, with the last 30 marked.
-- uses: attempt_facts
SELECT *, call_date >= DATE '2025-12-02' AS is_recent, if(is_connect = 1, is_opp, NULL) AS won
FROM attempt_facts
WHERE email_norm NOTNULL AND call_date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
