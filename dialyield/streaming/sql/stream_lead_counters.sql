-- Each lead's dials and last outcome per campaign.
-- uses: distinct_dials
SELECT
    id_lead, id_campaign, count(*) AS attempts, sum(is_connect)::BIGINT AS connects,
    min(ts_started) AS first_started, max(ts_started) AS last_started,
    min(ts_started) FILTER (is_connect = 1) AS first_connected,
    last(id_disposition ORDER BY ts_started, id_attempts_raw_data) AS last_disposition,
    attempts >= attempt_cap AS cap_reached
FROM distinct_dials
WHERE id_lead NOTNULL
GROUP BY id_lead, id_campaign, attempt_cap
