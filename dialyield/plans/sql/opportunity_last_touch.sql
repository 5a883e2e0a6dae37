-- Each first opportunity with the last connect before it.
-- uses: first_opportunities, unique_attempt_facts
SELECT * EXCLUDE (call), call.id AS id_attempts_raw_data, call.product AS planning_cluster,
    call.analyst AS email_norm, (first_opp_date - call.day)::INT AS lag_days
FROM (
    SELECT won.*, count(id_attempts_raw_data) AS touches,
        max({
            start: ts_started, id: id_attempts_raw_data, product: planning_cluster,
            analyst: email_norm, day: call_date
        }) FILTER (is_connect = 1) AS call
    FROM first_opportunities AS won
    LEFT JOIN unique_attempt_facts AS dial
        ON dial.id_lead = won.id_lead AND call_date <= first_opp_date
    GROUP BY ALL
)
