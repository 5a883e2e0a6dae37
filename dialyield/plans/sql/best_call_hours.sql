-- Weekday and hour slots, ranked by connect rate.
-- uses: distinct_dials
WITH slots AS (
    SELECT macro_product, isodow(call_date)::INT AS weekday, call_hour, count(*) AS attempts,
        sum(is_connect)::BIGINT AS connects, 100 * connects / attempts AS connect_pct
    FROM distinct_dials
    GROUP BY 1, 2, 3
)
SELECT *, if(attempts < 100, NULL, (
    SELECT 1 + count(*) FROM slots AS better
    WHERE better.macro_product = slots.macro_product AND better.attempts >= 100
        AND better.connects * slots.attempts > slots.connects * better.attempts
))::INT AS slot_rank
FROM slots
