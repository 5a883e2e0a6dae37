-- Kaplan-Meier share of leads converted by each day after the first dial.
-- uses: tracked_facts, first_opportunities
WITH subjects AS (
    SELECT *, (
        SELECT min(first_opp_date) FROM first_opportunities AS won
        WHERE won.id_lead = s.id_lead AND first_opp_date BETWEEN start AND DATE '2026-01-10'
    ) AS won_on
    FROM (
        SELECT id_lead, planning_cluster, min(call_date) AS start FROM tracked_facts GROUP BY ALL
    ) AS s
    WHERE start <= DATE '2026-01-10'
), days AS (
    SELECT planning_cluster, (ifnull(won_on, DATE '2026-01-10') - start)::INT AS duration_days,
        sum(count(*)) OVER (PARTITION BY planning_cluster ORDER BY duration_days DESC)::BIGINT
            AS at_risk,
        count(won_on) AS converted, count(*) - count(won_on) AS censored
    FROM subjects
    GROUP BY 1, 2
)
SELECT *,
    1 - product(1 - converted / at_risk) OVER (PARTITION BY planning_cluster ORDER BY duration_days)
        AS converted_share
FROM days
