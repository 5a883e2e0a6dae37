-- Per campaign: dials, the extra fact rows they give, and the links they lack.
-- uses: unique_attempt_facts
SELECT
    id_campaign,
    count(id_attempts_raw_data) AS attempts,
    (SELECT count(*) FROM scoped_dials AS d WHERE d.id_campaign = campaign_map.id_campaign)
        - attempts AS repeated_rows,
    (SELECT count(*) FROM attempt_facts AS f WHERE f.id_campaign = campaign_map.id_campaign)
        - (SELECT count(*) FROM scoped_dials AS d WHERE d.id_campaign = campaign_map.id_campaign)
        AS converter_rows,
    attempts - count(id_lead) AS no_lead,
    attempts - count(ts_imported) AS no_import,
    count(*) FILTER (timezone('America/Sao_Paulo', ts_imported)::DATE > call_date) AS negative_age,
    attempts - count(prospect_date) AS no_context,
    attempts - count(email_norm) AS no_analyst
FROM campaign_map LEFT JOIN unique_attempt_facts USING (id_campaign)
GROUP BY campaign_map.id_campaign
