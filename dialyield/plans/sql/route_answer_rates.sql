-- Each route's daily pick-up rate beside that of the week before.
-- uses: distinct_dials
WITH days AS (
    SELECT nullif(trim(lower(route), ' '), '') AS route_norm, call_date, count(*) AS attempts,
        sum(is_alo + is_connect)::BIGINT AS picked_up
    FROM distinct_dials
    GROUP BY ALL
)
SELECT *, 100 * picked_up / attempts AS pickup_pct, (
    SELECT 100 * sum(past.picked_up) / sum(past.attempts) FROM days AS past
    WHERE past.route_norm IS NOT DISTINCT FROM days.route_norm
        AND days.call_date - past.call_date BETWEEN 1 AND 7
) AS prior_week_pct
FROM days
