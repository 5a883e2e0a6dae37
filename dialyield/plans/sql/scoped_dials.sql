-- Dials of listed campaigns since the start date, with what follows from the dial alone.
SELECT
    *,
    timezone('America/Sao_Paulo', ts_started)::DATE AS call_date,
    hour(timezone('America/Sao_Paulo', ts_started))::INT AS call_hour,
    greatest(0, floor(epoch(ifnull(ts_wrap_ended, ts_call_ended))) - floor(epoch(ts_started)))::INT
        AS handle_seconds,
    -- The dispositions of an answered call, and of a connect.
    ifnull(id_disposition IN (137, 141, 142, 144, 626, 627, 628), false)::INT AS is_alo,
    ifnull(id_disposition = 2, false)::INT AS is_connect
FROM attempts_raw_data JOIN campaign_map USING (id_campaign)
WHERE call_date >= DATE '2025-10-01'
