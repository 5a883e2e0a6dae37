-- The newest and the first import of each lead into each campaign.
-- uses: latest_import
SELECT latest_import.*, min(mailing.ts_imported) AS first_imported
FROM latest_import JOIN mailing USING (id_lead, id_campaign)
GROUP BY ALL
