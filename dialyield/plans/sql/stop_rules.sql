-- The cut-offs of both curves, per segment.
-- uses: depth_curve, age_curve
SELECT
    planning_cluster, total_estoque_cluster, n_start_ss, n_end_ss, d_start_ss, d_end_ss,
    if(n_end_ss = 1, 0, arg_max(P2C_acumulado_pct, n_tentativa) FILTER (n_tentativa < n_end_ss))
        AS reach_before_stop_pct,
    max_reach_total
FROM depth_curve
JOIN (SELECT DISTINCT planning_cluster, d_start_ss, d_end_ss FROM age_curve)
    USING (planning_cluster)
GROUP BY 1, 2, 3, 4, 5, 6, 8
