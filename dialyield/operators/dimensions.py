"""Deduplicate source tables into dimensions with one row per agent, user, import or lead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.functions.calls import is_opportunity_event
from dialyield.functions.ordering import nulls_last
from dialyield.settings import Scope

# Lead attributes from the funnel: line of business, channel, segment, team, conversion track.
LEAD_ATTRIBUTES = (
    "nm_business_context",
    "company_report_origin",
    "planning_cluster_obt",
    "planning_operation",
    "planning_conversion_cluster",
)


def build_agent_directory(users: DataFrame, scope: Scope) -> DataFrame:
    """Deduplicate users to one row per dialer account.

    Account versions have no timestamp, so each field takes its maximum value. The company is
    ``UNKNOWN`` unless every version has an email.
    """
    accounts = users.groupBy("id_agent").agg(
        *(F.max(name).alias(name) for name in ("user_name", "login", "email")),
        F.max(F.lower("email")).alias("email_norm"),
        F.every(F.col("email").isNotNull()).alias("identified"),
    )
    return accounts.withColumns(
        {
            "email_domain": F.get(F.split("email_norm", "@"), 1),
            "sales_company": F.when(F.col("identified"), scope.sales_company).otherwise(
                "UNKNOWN"
            ),
        }
    ).drop("identified")


def user_keys_by_email(warehouse_users: DataFrame) -> DataFrame:
    """Return the latest (largest) warehouse surrogate key for each lower-cased email."""
    user_keys = warehouse_users.select(F.lower("email").alias("email_norm"), "sk_user")
    return (
        user_keys.dropna(subset="email_norm")
        .groupBy("email_norm")
        .agg(F.max("sk_user").alias("sk_user"))
    )


def latest_import(mailing: DataFrame) -> DataFrame:
    """Return the latest import, its list label and the first import time per lead and campaign.

    Null timestamps sort as oldest, and ties are broken by the smallest label. Also supports
    streaming DataFrames.
    """
    with_sort_key = mailing.withColumn("age", -F.unix_micros("ts_imported"))
    return with_sort_key.groupBy("id_lead", "id_campaign").agg(
        F.min(F.struct(*nulls_last("age", "joker_14")))["joker_14"].alias(
            "cluster_original"
        ),
        F.max("ts_imported").alias("ts_imported"),
        F.min("ts_imported").alias("first_imported"),
    )


def _funnel_in_scope(funnel: DataFrame, scope: Scope) -> DataFrame:
    recent = funnel.filter(
        F.col("sk_lead").isNotNull() & (F.col("step_date") >= scope.funnel_since)
    )
    return recent.withColumnsRenamed(
        {"sk_lead": "id_lead", "planning_cluster": "planning_cluster_obt"}
    )


def lead_context(funnel: DataFrame, scope: Scope) -> DataFrame:
    """Return the attributes and date of each lead's first prospect event, or first lead event."""
    step = F.col("cd_funnel_step")
    sort_key = F.struct(
        (step != "prospect").alias("is_fallback"),
        F.col("step_date").alias("prospect_date"),
        *nulls_last(*LEAD_ATTRIBUTES),
    )
    return (
        _funnel_in_scope(funnel, scope)
        .filter(step.isin("prospect", "lead"))
        .groupBy("id_lead")
        .agg(F.min(sort_key).alias("event"))
        .select(
            "id_lead",
            *(f"event.{name}" for name in (*LEAD_ATTRIBUTES, "prospect_date")),
        )
    )


def opportunity_events(funnel: DataFrame, scope: Scope) -> DataFrame:
    """Filter the funnel to in-scope opportunity events."""
    return _funnel_in_scope(funnel, scope).filter(is_opportunity_event())


def first_opportunities(funnel: DataFrame, scope: Scope) -> DataFrame:
    """Return the first opportunity date per lead and converting user."""
    return (
        opportunity_events(funnel, scope)
        .groupBy("id_lead", "sk_user_conversion")
        .agg(F.min("step_date").alias("first_opp_date"))
    )


def dialled_leads(attempts: DataFrame) -> DataFrame:
    """Return the distinct IDs of leads with at least one attempt."""
    return attempts.select("id_lead").distinct()
