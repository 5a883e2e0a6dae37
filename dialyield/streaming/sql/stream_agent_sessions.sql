-- Each agent's dials, split at pauses of more than half an hour.
-- uses: distinct_dials
WITH pauses AS (
    SELECT *, ts_started > lag(ts_started) OVER work + INTERVAL 30 MINUTE AS after_pause
    FROM distinct_dials
    WHERE id_agent NOTNULL
    WINDOW work AS (PARTITION BY id_agent ORDER BY ts_started)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY id_agent ORDER BY ts_started) AS stint
    FROM pauses
)
SELECT id_agent, min(ts_started) AS session_start, max(ts_started) AS last_started,
    count(*) AS attempts, sum(is_connect)::BIGINT AS connects
FROM numbered
GROUP BY id_agent, stint
