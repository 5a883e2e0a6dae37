-- The elasticity matrix without its tier names, which come from clustering.
-- uses: attempt_facts
SELECT
    planning_cluster_obt, quadrante_historico_90d AS quartil_analista,
    count(DISTINCT id_lead) AS vol_leads, sum(is_connect)::BIGINT AS vol_conectadas,
    sum(is_opp)::BIGINT AS vol_opps,
    ifnull(round_even(100 * vol_opps / nullif(vol_conectadas, 0) * 100, 0) / 100, 0) AS c2o_pct
FROM attempt_facts
JOIN segment_sheet USING (planning_cluster_obt)
JOIN analyst_rate_sheet ON email = email_norm
WHERE quartil_analista NOTNULL
GROUP BY 1, 2
