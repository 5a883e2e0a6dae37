-- How much better the top half of analysts converts than the bottom half, per segment.
-- uses: elasticity_cells
WITH halves AS (
    SELECT *, regexp_matches(quartil_analista, 'q[12]', 'i') AS is_top,
        regexp_matches(quartil_analista, 'q[34]', 'i') AND NOT is_top AS is_bottom
    FROM elasticity_cells
), gaps AS (
    SELECT
        planning_cluster_obt,
        100 * sum(vol_opps) FILTER (is_top) / nullif(sum(vol_conectadas) FILTER (is_top), 0)
            AS top_c2o_pct,
        100 * sum(vol_opps) FILTER (is_bottom) / nullif(sum(vol_conectadas) FILTER (is_bottom), 0)
            AS bottom_c2o_pct,
        round(top_c2o_pct - bottom_c2o_pct, 6) AS gap_pp
    FROM halves
    GROUP BY 1
)
SELECT *, gap_pp > median(gap_pp) OVER () AS is_elastic,
    if(gap_pp ISNULL, NULL, dense_rank() OVER (ORDER BY gap_pp DESC NULLS LAST))::INT AS priority
FROM gaps
