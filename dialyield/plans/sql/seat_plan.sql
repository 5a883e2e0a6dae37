-- Seats and connects per head by site, shift and campaign.
SELECT id_site, shift, campaign, seats::INT AS seats,
    topo_leads * spin_medio * hit_rate / hcs_totais AS con_hc
FROM (
    SELECT *, ifnull(pct_volume_sse, 0) AS share, round_even(hcs_totais * share, 0) AS specialists
    FROM capacity_plan
    WHERE hcs_totais > 0 AND share BETWEEN 0 AND 1
        AND least(topo_leads, spin_medio, hit_rate) >= 0
        AND isfinite(greatest(topo_leads, spin_medio, hit_rate))
), LATERAL (
    VALUES
        ('Core_Product_A', 'CORE_PRODUCT_A_SS', hcs_totais),
        ('Core_Product_B', 'CORE_PRODUCT_B_SSE', specialists),
        ('Core_Product_B', 'CORE_PRODUCT_B_SSI', hcs_totais - specialists),
        ('Core_Product_C', 'CORE_PRODUCT_C_SS', hcs_totais)
) AS campaigns(product, campaign, seats)
WHERE product = macro_product
