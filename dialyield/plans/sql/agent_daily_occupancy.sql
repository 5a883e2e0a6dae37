-- Each agent's busy time per day, by sweeping over the starts and ends of calls.
-- uses: distinct_dials
WITH edges AS (
    SELECT id_agent, call_date, is_connect, handle_seconds, unnest([1, -1]) AS change,
        floor(epoch(ts_started))::BIGINT + unnest([0, handle_seconds]) AS second
    FROM distinct_dials
    WHERE id_agent NOTNULL
), swept AS (
    SELECT *, sum(change) OVER day AS open_calls, lead(second) OVER day - second AS lasts
    FROM edges
    WINDOW day AS (PARTITION BY id_agent, call_date ORDER BY second)
)
SELECT
    id_agent, call_date, count(*) // 2 AS attempts, (sum(is_connect) // 2)::BIGINT AS connects,
    (sum(handle_seconds) // 2)::BIGINT AS handle_seconds,
    sum(if(open_calls > 0, lasts, 0))::BIGINT AS busy_seconds,
    max(second) - min(second) AS span_seconds
FROM swept
GROUP BY ALL
