-- Each dial once, with its analyst.
-- uses: distinct_dials, agent_directory
SELECT id_attempts_raw_data, id_lead, id_agent, id_campaign, macro_product AS planning_cluster,
    ts_started, call_date, call_hour, handle_seconds, is_alo, is_connect, email_norm
FROM distinct_dials LEFT JOIN agent_directory USING (id_agent)
