-- The figures of a capacity plan as the log shows them.
-- uses: distinct_dials
SELECT
    macro_product, date_trunc('month', call_date)::DATE AS call_month, count(*) AS attempts,
    count(DISTINCT id_lead) AS topo_leads, count(DISTINCT id_agent) AS hcs_totais,
    attempts / topo_leads AS spin_medio, avg(is_connect) AS hit_rate,
    sum(is_connect) / nullif(hcs_totais, 0) AS con_hc
FROM distinct_dials
WHERE id_lead NOTNULL AND macro_product <> 'Manual'
GROUP BY 1, 2
