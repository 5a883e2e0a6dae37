-- The thousand best next calls of each product.
-- uses: lead_histories, depth_curve
SELECT
    h.planning_cluster,
    row_number() OVER (
        PARTITION BY h.planning_cluster
        ORDER BY score_p2c DESC NULLS LAST, last_started DESC, id_lead
    )::INT AS call_order,
    id_lead, depth + 1 AS next_attempt, last_started, score_p2c
FROM lead_histories AS h
JOIN (SELECT DISTINCT planning_cluster, n_end_ss AS stop FROM depth_curve) USING (planning_cluster)
LEFT JOIN depth_curve AS c ON c.planning_cluster = h.planning_cluster AND n_tentativa = depth + 1
WHERE first_connect ISNULL AND depth + 1 < stop
QUALIFY call_order <= 1000
