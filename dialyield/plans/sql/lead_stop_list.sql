-- What the dialer should do with each lead.
-- uses: lead_histories, stop_rules
SELECT
    id_lead, planning_cluster, depth, first_connect, age_days,
    CASE
        WHEN first_connect NOTNULL THEN 'connected'
        WHEN depth + 1 >= n_end_ss OR age_days >= d_end_ss THEN 'stop'
        WHEN depth + 1 >= n_start_ss OR age_days >= d_start_ss THEN 'ease_off'
        ELSE 'call'
    END AS status
FROM lead_histories JOIN stop_rules USING (planning_cluster)
