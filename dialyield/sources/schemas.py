"""Schema definitions for the input tables."""

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per dial attempt. Rows with the same id_attempts_raw_data are duplicate deliveries.
    "attempts_raw_data": {
        "id_attempts_raw_data": "bigint",
        "id_agent": "bigint",
        "id_call": "bigint",
        "id_campaign": "bigint",
        "id_lead": "bigint",
        "id_disposition": "int",
        "route": "string",
        "table_name": "string",
        "ts_started": "timestamp",
        "ts_call_ended": "timestamp",
        "ts_wrap_ended": "timestamp",
        "ts_loaded": "timestamp",
    },
    # One row per import of a lead into a campaign; joker_14 is the mailing list label.
    "mailing": {
        "id_lead": "bigint",
        "id_campaign": "bigint",
        "joker_14": "string",
        "ts_imported": "timestamp",
    },
    # One row per sales funnel event of a lead. planning_cluster is a funnel segment, not a product.
    "obt_supply": {
        "sk_lead": "bigint",
        "nm_business_context": "string",
        "company_report_origin": "string",
        "planning_cluster": "string",
        "planning_operation": "string",
        "planning_conversion_cluster": "string",
        "cd_funnel_step": "string",
        "step_date": "date",
        "sk_user_conversion": "bigint",
        "ts_loaded": "timestamp",
    },
    # One row per version of a dialer account.
    "dialer_users": {
        "id_agent": "bigint",
        "user_name": "string",
        "login": "string",
        "email": "string",
    },
    # One row per warehouse user key.
    "dim_user": {"sk_user": "bigint", "email": "string"},
    # One row per in-scope campaign.
    "campaign_map": {
        "id_campaign": "bigint",
        "campaign_name": "string",
        "macro_product": "string",
        "campaign_group": "string",
        "attempt_cap": "int",
    },
    # One row per funnel segment, with its planner-assigned score.
    "segment_sheet": {"planning_cluster_obt": "string", "score_ponderado": "double"},
    # One row per analyst, with planner-assigned scores.
    "analyst_score_sheet": {
        "email": "string",
        "score_ponderado_90d": "double",
        "score_ponderado_30d": "double",
        "vol_conectadas_30d": "bigint",
    },
    # One row per analyst, with grades and manually entered opportunities per 100 connects.
    "analyst_rate_sheet": {
        "email": "string",
        "quadrante_historico_90d": "string",
        "quadrante_recente_30d": "string",
        "c2o_price_90d": "string",
        "c2o_price_30d": "string",
        "c2o_indicaai_90d": "string",
        "c2o_indicaai_30d": "string",
        "c2o_owner_90d": "string",
        "c2o_owner_30d": "string",
    },
    # One row per site, shift and product: seats, leads, dials per lead and connects per dial.
    "capacity_plan": {
        "id_site": "bigint",
        "shift": "string",
        "macro_product": "string",
        "hcs_totais": "int",
        "topo_leads": "double",
        "spin_medio": "double",
        "hit_rate": "double",
        "pct_volume_sse": "double",
    },
    # One row per analyst available for a shift at a site.
    "shift_roster": {"id_site": "bigint", "shift": "string", "email": "string"},
    # One row per random assignment of an attempt limit to a lead entering a campaign.
    "redial_trial": {
        "id_lead": "bigint",
        "id_campaign": "bigint",
        "ts_assigned": "timestamp",
        "attempt_limit": "int",
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
