-- Unique facts that the dialer placed on a known lead, with the lead's age and first connect.
-- uses: unique_attempt_facts
SELECT
    *,
    (call_date - timezone('America/Sao_Paulo', ts_imported)::DATE)::INT AS dias_vida,
    min(n_tentativa) FILTER (is_connect = 1) OVER (PARTITION BY id_lead, planning_cluster)
        AS first_connect
FROM unique_attempt_facts
WHERE id_lead NOTNULL AND planning_cluster <> 'Manual'
