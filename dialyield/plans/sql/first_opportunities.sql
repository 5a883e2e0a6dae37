-- The first opportunity of each dialled lead, per converter.
-- uses: scoped_dials
SELECT sk_lead AS id_lead, sk_user_conversion, min(step_date) AS first_opp_date
FROM obt_supply SEMI JOIN scoped_dials ON scoped_dials.id_lead = sk_lead
WHERE starts_with(cd_funnel_step, 'opportunity') AND step_date >= DATE '2025-01-01'
GROUP BY ALL
