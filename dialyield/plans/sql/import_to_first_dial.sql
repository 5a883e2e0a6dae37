-- How long imports wait for their first dial.
WITH imports AS (
    SELECT *, timezone('America/Sao_Paulo', ts_imported)::DATE AS import_date,
        lead(ts_imported, 1, 'infinity')
            OVER (PARTITION BY id_lead, id_campaign ORDER BY ts_imported) AS replaced
    FROM (SELECT DISTINCT id_lead, id_campaign, ts_imported FROM mailing WHERE ts_imported NOTNULL)
    SEMI JOIN campaign_map USING (id_campaign)
    WHERE id_lead NOTNULL
), waits AS (
    SELECT *, ((
        SELECT epoch_us(min(ts_started)) FROM attempts_raw_data AS dial
        WHERE dial.id_lead = imports.id_lead AND dial.id_campaign = imports.id_campaign
            AND ts_started >= ts_imported AND ts_started < replaced
    ) - epoch_us(ts_imported)) // 1000000 AS wait
    FROM imports
    WHERE import_date >= DATE '2025-10-01'
)
SELECT id_campaign, import_date, count(*) AS imports, count(*) - count(wait) AS undialled,
    count(*) FILTER (wait < 86400) AS dialled_in_24h, median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
