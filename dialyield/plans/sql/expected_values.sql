-- The opportunities each analyst is expected to win in each campaign.
-- uses: typed_rates
SELECT
    email, campaign,
    regexp_matches(concat(quadrante_historico_90d, ' ', quadrante_recente_30d), 'q[12]', 'i')
        AS is_eligible_sse,
    (0.6 * ifnull(rates[1], 0) + 0.4 * ifnull(rates[2], 0)) / 100 AS blended_rate,
    (blended_rate + if(is_eligible_sse, uplift, 0)) * con_hc * 0.85 AS expected_value
FROM typed_rates, LATERAL (
    -- The default campaigns: their rates, connects per head and uplift.
    VALUES
        ('CORE_PRODUCT_B_SSE', [c2o_price_90d, c2o_price_30d], 40086 * 11.9 * 0.075 / 20, 0.0095),
        ('CORE_PRODUCT_B_SSI', [c2o_price_90d, c2o_price_30d], 40086 * 11.9 * 0.075 / 20, 0),
        ('CORE_PRODUCT_A_SS', [c2o_indicaai_90d, c2o_indicaai_30d], 54434 * 8.1 * 0.089 / 16, 0),
        ('CORE_PRODUCT_C_SS', [c2o_owner_90d, c2o_owner_30d], 7269 * 11.1 * 0.09 / 7, 0)
) AS campaigns(campaign, rates, con_hc, uplift)
