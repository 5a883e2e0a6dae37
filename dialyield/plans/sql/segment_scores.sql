-- Each funnel segment's conversion, damped for low volume.
-- uses: attempt_facts
SELECT
    planning_cluster_obt, sum(is_connect)::BIGINT AS vol_conectadas,
    sum(is_connect * is_opp)::BIGINT AS vol_opps,
    100 * vol_opps / nullif(vol_conectadas, 0) AS c2o_pct,
    ifnull(100 * c2o_pct / nullif(max(c2o_pct) OVER (), 0)
        * sqrt(vol_conectadas / nullif(max(vol_conectadas) OVER (), 0)), 0) AS score_ponderado
FROM attempt_facts
WHERE planning_cluster_obt NOTNULL
GROUP BY 1
