-- Each analyst's conversion over 90 and 30 days, damped for low volume.
-- uses: scored_period
SELECT
    email, n90 AS vol_conectadas_90d, n30 AS vol_conectadas_30d,
    ifnull(100 * r90 / nullif(max(r90) OVER (), 0) * sqrt(n90 / nullif(max(n90) OVER (), 0)), 0)
        AS score_ponderado_90d,
    ifnull(100 * r30 / nullif(max(r30) OVER (), 0) * sqrt(n30 / nullif(max(n30) OVER (), 0)), 0)
        AS score_ponderado_30d
FROM (
    SELECT email_norm AS email, count(won) AS n90, avg(won) AS r90,
        count(won) FILTER (is_recent) AS n30, avg(won) FILTER (is_recent) AS r30
    FROM scored_period
    GROUP BY ALL
)
