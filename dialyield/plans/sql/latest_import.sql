-- The newest import of each lead into each campaign.
SELECT DISTINCT ON (id_lead, id_campaign) * RENAME (joker_14 AS cluster_original)
FROM mailing
ORDER BY ts_imported DESC NULLS LAST, joker_14 NULLS LAST
