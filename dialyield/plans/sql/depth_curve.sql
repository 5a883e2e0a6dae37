-- The exhaustion curve by attempt number.
-- uses: scored_buckets
SELECT
    segment AS planning_cluster, bucket AS n_tentativa, dialled AS leads_tentados_n,
    connected AS conexoes_n, first_connected AS novas_conexoes_unicas,
    universe AS total_estoque_cluster, marginal_bp / 100 AS P2C_marginal_pct,
    reach_bp / 100 AS P2C_acumulado_pct, by_volume.rate AS raw_max_p2c, most AS max_vol_cluster,
    pool_bp / 100 AS pool_prospect_pct, efficiency_bp / 100 AS eficiencia_relativa,
    score AS score_p2c, gain_bp / 100 AS ganho_reach, ease_off AS n_start_ss, stop AS n_end_ss,
    peak_bp / 100 AS max_reach_total
FROM scored_buckets
WHERE curve = 'depth'
