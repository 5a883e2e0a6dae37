-- The depth curve per product and channel.
-- uses: scored_buckets
SELECT
    segment AS planning_cluster, part AS company_report_origin, bucket AS n_tentativa,
    dialled AS leads_tentados_n, connected AS conexoes_n, first_connected AS novas_conexoes_unicas,
    marginal_bp / 100 AS P2C_marginal_pct, reach_bp / 100 AS P2C_acumulado_pct, score AS score_p2c,
    ease_off AS n_start_ss, stop AS n_end_ss
FROM scored_buckets
WHERE curve = 'channel'
