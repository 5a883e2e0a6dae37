-- The depth cut-offs as they stood on each Sunday.
-- uses: scored_buckets
SELECT DISTINCT
    part::DATE AS as_of, segment AS planning_cluster, universe AS total_estoque_cluster,
    by_volume.rate AS raw_max_p2c, ease_off AS n_start_ss, stop AS n_end_ss,
    peak_bp / 100 AS max_reach_total
FROM scored_buckets
WHERE curve = 'history'
