-- Counts, rates and cut-offs of every curve. Columns ending in _bp are hundredths of a percent.
-- uses: curve_rows
WITH marked AS (
    SELECT *,
        min(bucket) FILTER (is_connect = 1) OVER (PARTITION BY curve, segment, part, id_lead)
            AS hit,
        count(DISTINCT id_lead) OVER (PARTITION BY curve, segment, part) AS universe
    FROM curve_rows
), counts AS (
    SELECT curve, axis, segment, part, bucket, universe, count(*) AS attempts,
        count(DISTINCT id_lead) AS dialled,
        count(DISTINCT id_lead) FILTER (is_connect = 1) AS connected,
        count(DISTINCT id_lead) FILTER (bucket = hit) AS first_connected
    FROM marked
    GROUP BY ALL
), rates AS (
    SELECT *, max(dialled) OVER whole AS most,
        (20000 * connected + dialled) // nullif(2 * dialled, 0) AS marginal_bp,
        (20000 * dialled + most) // nullif(2 * most, 0) AS pool_bp,
        (20000 * sum(first_connected) OVER (whole ORDER BY bucket NULLS FIRST) + universe)
            // nullif(2 * universe, 0) AS reach_bp
    FROM counts
    WINDOW whole AS (PARTITION BY curve, segment, part)
), benchmarks AS (
    SELECT *,
        max({rate: 100 * connected / nullif(dialled, 0), hits: connected, leads: dialled})
            FILTER (dialled >= 100) OVER whole AS by_volume,
        max(marginal_bp) FILTER (pool_bp >= 1000) OVER whole AS by_share
    FROM rates
    WINDOW whole AS (PARTITION BY curve, segment, part)
), scores AS (
    SELECT *,
        if(axis = 'age',
            (20000 * marginal_bp + by_share) // nullif(2 * by_share, 0),
            ((200 * marginal_bp * by_volume.leads + by_volume.hits) // nullif(2 * by_volume.hits, 0)
                + 50) // 100
        ) AS efficiency_bp,
        -- Through text, so that the double is rounded as it prints.
        round((efficiency_bp / 100 * sqrt(pool_bp / 10000))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
            AS score
    FROM benchmarks
)
SELECT *,
    reach_bp - lag(reach_bp, 1, 0) OVER (whole ORDER BY bucket NULLS FIRST) AS gain_bp,
    max(reach_bp) OVER whole AS peak_bp,
    ifnull(min(bucket) FILTER (score < 75) OVER whole, if(axis = 'age', 16, 21))::INT AS ease_off,
    ifnull(min(bucket) FILTER (score < 50) OVER whole, if(axis = 'age', 16, 21))::INT AS stop
FROM scores
WINDOW whole AS (PARTITION BY curve, segment, part)
