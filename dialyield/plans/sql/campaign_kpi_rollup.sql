-- Dial figures by campaign and day, with totals.
-- uses: distinct_dials
SELECT
    CASE grouping(macro_product, id_campaign, call_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'campaign' WHEN 3 THEN 'product' ELSE 'total'
    END AS grain,
    macro_product, id_campaign, call_date, count(*) AS attempts, count(DISTINCT id_lead) AS leads,
    count(DISTINCT id_agent) AS agents, sum(is_alo)::BIGINT AS answered,
    sum(is_connect)::BIGINT AS connects, sum(handle_seconds)::BIGINT AS handle_seconds
FROM distinct_dials
GROUP BY ROLLUP (macro_product, id_campaign, call_date)
HAVING attempts > 0
