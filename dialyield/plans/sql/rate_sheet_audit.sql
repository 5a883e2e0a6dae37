-- The cells of the rate sheet by column and verdict.
-- uses: typed_rates
SELECT
    rate_column,
    CASE
        WHEN number BETWEEN 0 AND 100 THEN 'usable'
        WHEN number NOTNULL THEN 'out_of_range'
        WHEN regexp_matches(typed, '[^[:space:]]') THEN 'unreadable'
        ELSE 'blank'
    END AS verdict,
    count(*) AS cells,
    min(typed) AS example
FROM (FROM analyst_rate_sheet UNPIVOT INCLUDE NULLS (typed FOR rate_column IN (COLUMNS('^c2o_'))))
JOIN (FROM typed_rates UNPIVOT INCLUDE NULLS (number FOR rate_column IN (COLUMNS('^c2o_'))))
    USING (email, rate_column)
GROUP BY ALL
