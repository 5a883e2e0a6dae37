-- Each unusable 90-day rate, estimated from the analyst's other products.
-- uses: typed_rates
SELECT email, macro_product,
    if(
        elsewhere NOTNULL AND count(DISTINCT elsewhere) FILTER (rate NOTNULL) OVER product > 1,
        regr_intercept(rate, elsewhere) OVER product
            + elsewhere * regr_slope(rate, elsewhere) OVER product,
        avg(rate) OVER product
    ) AS estimated_c2o_pct
FROM typed_rates, LATERAL (
    VALUES
        ('Core_Product_A', c2o_indicaai_90d, list_avg([c2o_price_90d, c2o_owner_90d])),
        ('Core_Product_B', c2o_price_90d, list_avg([c2o_indicaai_90d, c2o_owner_90d])),
        ('Core_Product_C', c2o_owner_90d, list_avg([c2o_indicaai_90d, c2o_price_90d]))
) AS products(macro_product, rate, elsewhere)
WINDOW product AS (PARTITION BY macro_product)
QUALIFY rate ISNULL
