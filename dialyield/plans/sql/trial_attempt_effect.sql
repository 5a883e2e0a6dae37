-- What each randomly drawn dial limit brought within 21 days, against the campaign's usual cap.
-- uses: distinct_dials
WITH entries AS (
    SELECT *, timezone('America/Sao_Paulo', ts_assigned)::DATE AS drawn_on
    FROM redial_trial JOIN campaign_map USING (id_campaign)
    WHERE drawn_on >= DATE '2025-10-01' AND attempt_limit >= 0 AND id_lead IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY id_lead, id_campaign ORDER BY ts_assigned, attempt_limit) = 1
), wins AS (
    SELECT sk_lead, min(step_date) AS won
    FROM obt_supply
    WHERE starts_with(cd_funnel_step, 'opportunity') AND step_date >= DATE '2025-01-01'
    GROUP BY ALL
), outcomes AS (
    SELECT
        e.macro_product, e.id_campaign, e.id_lead, attempt_limit,
        attempt_limit = e.attempt_cap AS is_control,
        ifnull(won BETWEEN drawn_on AND drawn_on + 21, false) AS converted,
        count(id_attempts_raw_data) AS attempts, ifnull(max(is_connect), 0) AS reached
    FROM entries AS e
    LEFT JOIN wins ON sk_lead = e.id_lead
    LEFT JOIN distinct_dials AS d
        ON d.id_lead = e.id_lead AND d.id_campaign = e.id_campaign
        AND ts_started >= ts_assigned AND call_date <= drawn_on + 21
    GROUP BY ALL
), arms AS (
    SELECT
        macro_product, id_campaign, attempt_limit, is_control, count(*) AS leads,
        avg(attempts) AS dials_per_lead,
        100 * avg((attempts > attempt_limit)::INT) AS over_limit_pct,
        100 * avg(reached) AS reached_pct,
        100 * avg(converted::INT) AS converted_pct,
        (sum(converted::INT) + 1) / (count(*) + 2) AS smoothed
    FROM outcomes
    GROUP BY ALL
)
SELECT
    a.* EXCLUDE (smoothed),
    a.dials_per_lead - c.dials_per_lead AS extra_dials_per_lead,
    a.reached_pct - c.reached_pct AS extra_reach_pp,
    a.converted_pct - c.converted_pct AS effect_pp,
    100 * sqrt(
        a.smoothed * (1 - a.smoothed) / (a.leads + 2) + c.smoothed * (1 - c.smoothed) / (c.leads + 2)
    ) AS standard_error_pp
FROM arms AS a
LEFT JOIN arms AS c ON c.id_campaign = a.id_campaign AND c.is_control AND NOT a.is_control
