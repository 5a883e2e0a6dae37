-- Each analyst's conversion per core product over 90 and 30 days.
-- uses: scored_period
SELECT
    email_norm AS email,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_B') AS c2o_price_90d,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_B' AND is_recent) AS c2o_price_30d,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_A') AS c2o_indicaai_90d,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_A' AND is_recent) AS c2o_indicaai_30d,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_C') AS c2o_owner_90d,
    100 * avg(won) FILTER (planning_cluster = 'Core_Product_C' AND is_recent) AS c2o_owner_30d
FROM scored_period
GROUP BY ALL
