-- What each attempt limit would have saved and lost.
-- uses: tracked_facts
SELECT
    planning_cluster, attempt_limit::INT AS attempt_limit,
    count(*) FILTER (n_tentativa > attempt_limit) AS attempts_saved,
    sum(if(n_tentativa > attempt_limit, handle_seconds, 0))::BIGINT AS seconds_saved,
    count(DISTINCT id_lead) FILTER (first_connect <= attempt_limit) AS leads_reached,
    count(DISTINCT id_lead) FILTER (first_connect > attempt_limit) AS leads_lost,
    count(*) FILTER (first_connect > attempt_limit AND n_tentativa = first_connect AND is_opp = 1)
        AS opps_lost
FROM (SELECT *, unnest(generate_series(1, 21)) AS attempt_limit FROM tracked_facts)
GROUP BY ALL
