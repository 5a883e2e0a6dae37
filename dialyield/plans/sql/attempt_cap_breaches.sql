-- Leads dialled beyond their campaign's cap.
-- uses: distinct_dials
SELECT
    id_lead, id_campaign, attempt_cap, count(*) AS attempts,
    count(*) FILTER (is_excess) AS excess_attempts,
    count(*) FILTER (is_excess AND is_connect = 1) AS excess_connects,
    min(ts_started) FILTER (is_excess) AS first_breach
FROM (
    SELECT *, attempt_cap < row_number() OVER (
        PARTITION BY id_lead, id_campaign ORDER BY ts_started, id_attempts_raw_data
    ) AS is_excess
    FROM distinct_dials
    WHERE id_lead NOTNULL
)
GROUP BY ALL
HAVING bool_or(is_excess)
