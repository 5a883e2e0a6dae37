-- The connect rate of redials by the wait before them.
-- uses: distinct_dials
SELECT
    macro_product,
    list_max([m FOR m IN [0, 15, 60, 240, 1440, 4320] IF m * 60000000::BIGINT <= gap])
        AS gap_from_minutes,
    count(*) AS redials, sum(is_connect)::BIGINT AS connects, 100 * avg(is_connect) AS connect_pct
FROM (
    SELECT *, epoch_us(ts_started) - epoch_us(lag(ts_started) OVER history) AS gap
    FROM distinct_dials
    WHERE id_lead NOTNULL
    WINDOW history AS (
        PARTITION BY id_lead, macro_product ORDER BY ts_started, id_attempts_raw_data
    )
    QUALIFY lag(is_connect) OVER history = 0
)
GROUP BY 1, 2
