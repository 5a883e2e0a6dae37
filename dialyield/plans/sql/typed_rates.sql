-- The rate sheet with its percentages as numbers; null where a cell holds no usable one.
SELECT email, quadrante_historico_90d, quadrante_recente_30d,
    if(
        regexp_full_match(
            COLUMNS('^c2o_'), '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*'
        ) AND isfinite(TRY_CAST(COLUMNS('^c2o_') AS DOUBLE)),
        TRY_CAST(COLUMNS('^c2o_') AS DOUBLE),
        NULL
    )
FROM analyst_rate_sheet
