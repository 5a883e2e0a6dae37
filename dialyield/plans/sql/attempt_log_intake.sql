-- Delivered rows and distinct dials per day of arrival and status.
SELECT
    timezone('America/Sao_Paulo', ts_loaded)::DATE AS load_date,
    CASE
        WHEN ts_started ISNULL THEN 'no_start'
        WHEN macro_product ISNULL THEN 'unlisted_campaign'
        WHEN timezone('America/Sao_Paulo', ts_started) < DATE '2025-10-01' THEN 'before_period'
        WHEN id_lead ISNULL THEN 'no_lead'
        WHEN ts_call_ended < ts_started OR ts_wrap_ended < ts_started THEN 'ends_before_start'
        ELSE 'accepted'
    END AS status,
    count(*) AS delivered_rows,
    count(DISTINCT id_attempts_raw_data) AS stored_rows
FROM attempts_raw_data LEFT JOIN campaign_map USING (id_campaign)
GROUP BY ALL
