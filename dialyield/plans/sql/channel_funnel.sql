-- Funnel leads by channel and cohort, and how far they got.
-- uses: funnel_context, scoped_dials
WITH won AS (
    SELECT sk_lead, step_date FROM obt_supply
    WHERE starts_with(cd_funnel_step, 'opportunity') AND step_date >= DATE '2025-01-01'
), reached AS (
    SELECT id_lead AS sk_lead, min(call_date) AS day FROM scoped_dials
    WHERE is_connect = 1
    GROUP BY 1
)
SELECT
    company_report_origin, date_trunc('month', prospect_date)::DATE AS cohort_month,
    count(*) AS leads,
    count(*) FILTER (sk_lead IN (SELECT id_lead FROM scoped_dials)) AS dialled,
    count(*) FILTER (sk_lead IN (SELECT sk_lead FROM reached)) AS connected,
    count(*) FILTER (sk_lead IN (SELECT sk_lead FROM won)) AS opportunities,
    count(*) FILTER (
        sk_lead IN (SELECT sk_lead FROM won NATURAL JOIN reached WHERE step_date >= day)
    ) AS converted_after_connect
FROM funnel_context
GROUP BY 1, 2
