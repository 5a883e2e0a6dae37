-- Both exhaustion curves by lead age.
-- uses: scored_buckets
SELECT
    curve, segment AS planning_cluster, bucket AS dias_vida, dialled AS leads_tentados_dia,
    connected AS conexoes_dia, first_connected AS novas_conexoes_unicas,
    ((200 * attempts + dialled) // nullif(2 * dialled, 0)) / 100 AS avg_tentativas_por_idade,
    universe AS total_estoque_cluster, marginal_bp / 100 AS P2C_marginal_pct,
    reach_bp / 100 AS P2C_acumulado_pct, most AS max_vol_cluster,
    pool_bp / 100 AS pool_prospect_pct, efficiency_bp / 100 AS eficiencia_relativa,
    score AS score_p2c, gain_bp / 100 AS ganho_reach, ease_off AS d_start_ss, stop AS d_end_ss,
    peak_bp / 100 AS max_reach_total
FROM scored_buckets
WHERE axis = 'age'
