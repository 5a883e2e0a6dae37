-- Connects with the opportunity days that follow within two weeks.
-- uses: distinct_dials
SELECT DISTINCT id_attempts_raw_data, step_date AS opp_date, id_lead, id_agent, call_date,
    (step_date - call_date)::INT AS lag_days
FROM distinct_dials JOIN obt_supply ON sk_lead = id_lead
WHERE is_connect = 1 AND starts_with(cd_funnel_step, 'opportunity') AND lag_days BETWEEN 0 AND 14
