-- The fact table with one row per dial.
-- uses: attempt_facts
SELECT * REPLACE ((row_number() OVER history)::INT AS n_tentativa)
FROM (SELECT DISTINCT * REPLACE (0 AS n_tentativa) FROM attempt_facts)
WINDOW history AS (PARTITION BY id_lead, planning_cluster ORDER BY ts_started, id_attempts_raw_data)
