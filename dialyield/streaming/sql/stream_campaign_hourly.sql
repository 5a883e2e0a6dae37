-- Dial counts per campaign and clock hour.
-- uses: distinct_dials
SELECT
    id_campaign, to_timestamp(floor(epoch(ts_started) / 3600) * 3600) AS hour_start,
    count(*) AS attempts, sum(is_alo)::BIGINT AS answered, sum(is_connect)::BIGINT AS connects,
    count(*) FILTER (ts_loaded > ts_started + INTERVAL 24 HOUR) AS late_attempts
FROM distinct_dials
GROUP BY ALL
