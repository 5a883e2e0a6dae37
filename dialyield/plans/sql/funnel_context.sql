-- The event that describes each lead of the funnel, dialled or not.
SELECT DISTINCT ON (sk_lead)
    * EXCLUDE (cd_funnel_step, sk_user_conversion, ts_loaded)
    RENAME (planning_cluster AS planning_cluster_obt, step_date AS prospect_date)
FROM obt_supply
WHERE sk_lead NOTNULL AND step_date >= DATE '2025-01-01' AND cd_funnel_step IN ('prospect', 'lead')
ORDER BY
    cd_funnel_step = 'lead', step_date, nm_business_context, company_report_origin,
    planning_cluster, planning_operation, planning_conversion_cluster
