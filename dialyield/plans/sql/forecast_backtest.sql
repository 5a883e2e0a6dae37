-- Forecast and actual opportunities per product and month.
-- uses: unique_attempt_facts, first_opportunities
WITH connects AS (
    SELECT email_norm, planning_cluster, call_date,
        date_trunc('month', call_date)::DATE AS call_month,
        (SELECT min(first_opp_date) FROM first_opportunities AS won
            WHERE won.id_lead = dial.id_lead AND first_opp_date >= call_date) AS converts_on
    FROM unique_attempt_facts AS dial
    WHERE is_connect = 1 AND email_norm NOTNULL
        AND planning_cluster IN ('Core_Product_A', 'Core_Product_B', 'Core_Product_C')
), months AS (
    SELECT email_norm, planning_cluster, call_month, count(*) AS made, count(converts_on) AS actual
    FROM connects
    GROUP BY ALL
), forecasts AS (
    SELECT m.planning_cluster, m.call_month, made, actual, count(past.call_date) AS earlier,
        made * 0.85 * (
            0.6 * avg(ifnull(converts_on < m.call_month, false)::INT)
            + 0.4 * ifnull(avg(ifnull(converts_on < m.call_month, false)::INT)
                FILTER (m.call_month - past.call_date <= 30), 0)
        ) AS forecast
    FROM months AS m
    LEFT JOIN connects AS past
        ON past.email_norm = m.email_norm AND past.planning_cluster = m.planning_cluster
            AND m.call_month - past.call_date BETWEEN 1 AND 90
    GROUP BY m.email_norm, m.planning_cluster, m.call_month, made, actual
)
SELECT planning_cluster, call_month, count(*) AS analysts,
    count(*) FILTER (earlier = 0) AS unrated_analysts, sum(made)::BIGINT AS connects,
    sum(forecast) AS opps_forecast, sum(actual)::BIGINT AS opps_actual,
    sum(abs(forecast - actual)) AS absolute_error
FROM forecasts
GROUP BY ALL
