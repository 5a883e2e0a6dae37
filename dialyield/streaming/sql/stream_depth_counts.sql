-- Leads dialled, connected and first connected per product and attempt number.
-- uses: tracked_facts
SELECT planning_cluster AS macro_product, n_tentativa, count(*) AS leads_tentados_n,
    sum(is_connect)::BIGINT AS conexoes_n,
    count(*) FILTER (n_tentativa = first_connect) AS novas_conexoes_unicas
FROM tracked_facts
GROUP BY ALL
