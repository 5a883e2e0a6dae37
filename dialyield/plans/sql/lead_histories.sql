-- Where each known lead stands in each product that the dialer works.
-- uses: attempt_facts
SELECT
    id_lead, planning_cluster, max(n_tentativa) AS depth,
    min(n_tentativa) FILTER (is_connect = 1) AS first_connect, max(ts_started) AS last_started,
    (DATE '2026-01-10' - timezone('America/Sao_Paulo', max(ts_imported))::DATE)::INT AS age_days
FROM attempt_facts
WHERE id_lead NOTNULL AND planning_cluster <> 'Manual'
GROUP BY ALL
