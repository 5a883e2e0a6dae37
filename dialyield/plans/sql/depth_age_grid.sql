-- Leads per product, attempt number and age.
-- uses: tracked_facts
SELECT
    planning_cluster, n_tentativa, dias_vida, count(DISTINCT id_lead) AS leads_dialled,
    count(DISTINCT id_lead) FILTER (is_connect = 1) AS leads_connected,
    count(DISTINCT id_lead) FILTER (n_tentativa = first_connect) AS first_connects,
    100 * leads_connected / leads_dialled AS connect_pct
FROM tracked_facts
GROUP BY 1, 2, 3
