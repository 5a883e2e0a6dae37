"""Data quality checks on the dial log: row validation, reconciliation and referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_date, local_instant
from dialyield.functions.numeric import flag
from dialyield.operators.attempts import ATTEMPT_ID, campaigns_in_scope
from dialyield.operators.bucket_counts import lead_age
from dialyield.operators.dimensions import build_agent_directory
from dialyield.operators.facts import COPIES_COLUMN, FactBuilder
from dialyield.operators.skew import skew_join
from dialyield.settings import Scope

ACCEPTED = "accepted"


def with_intake_status(
    dial_log: DataFrame, catalog: DataFrame, scope: Scope
) -> DataFrame:
    """Add a ``status`` column with the first validation rule each row fails, or ``accepted``."""
    campaigns = campaigns_in_scope(catalog, scope).select(
        "id_campaign", F.lit(True).alias("listed")
    )
    started_at = F.col("ts_started")
    status = (
        F.when(started_at.isNull(), "no_start")
        .when(F.col("listed").isNull(), "unlisted_campaign")
        .when(
            started_at < local_instant(scope.attempts_since, scope.time_zone),
            "before_period",
        )
        .when(F.col("id_lead").isNull(), "no_lead")
        .when(
            F.least("ts_call_ended", "ts_wrap_ended") < started_at, "ends_before_start"
        )
        .otherwise(ACCEPTED)
    )
    joined = skew_join(dial_log, campaigns, ["id_campaign"], spread_by=[ATTEMPT_ID])
    return joined.select(*dial_log.columns, status.alias("status"))


def reconcile_intake_counts(
    delivered: DataFrame, stored: DataFrame, zone: str
) -> DataFrame:
    """Compare delivered rows (the sum of ``count``) with stored rows per load date and status."""

    def aggregate_counts(
        df: DataFrame, count_expr: Column, output_col: str
    ) -> DataFrame:
        load_date = local_date("ts_loaded", zone).alias("load_date")
        return df.groupBy(load_date, "status").agg(count_expr.alias(output_col))

    reconciled = aggregate_counts(delivered, F.sum("count"), "delivered_rows").join(
        aggregate_counts(stored, F.count("*"), "stored_rows"),
        ["load_date", "status"],
        "full",
    )
    return reconciled.fillna(0)


def audit_links(
    attempts: DataFrame,
    catalog: DataFrame,
    mailing: DataFrame,
    funnel: DataFrame,
    users: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Count attempts, duplicates, join fan-out and missing or invalid references per campaign."""
    columns = ("id_lead", "id_campaign", "id_agent", "ts_started", "call_date")
    unique_attempts = attempts.groupBy(ATTEMPT_ID, *columns).agg(
        F.count("*").alias("deliveries")
    )
    facts = (
        FactBuilder.of(unique_attempts, scope, like=attempts)
        .with_opportunities(funnel)
        .with_imports(mailing)
        .with_context(funnel)
        .with_agents(build_agent_directory(users, scope))
        .rows
    )
    violations = {
        "no_lead": F.col("id_lead").isNull(),
        "no_import": F.col("ts_imported").isNull(),
        "negative_age": lead_age(scope.time_zone) < 0,
        "no_context": F.col("prospect_date").isNull(),
        "no_analyst": F.col("email_norm").isNull(),
    }
    audit_counts = facts.groupBy("id_campaign").agg(
        F.count("*").alias("attempts"),
        F.sum(F.col("deliveries") - 1).alias("repeated_rows"),
        F.sum(F.col("deliveries") * (F.col(COPIES_COLUMN) - 1)).alias("converter_rows"),
        *(F.sum(flag(condition)).alias(name) for name, condition in violations.items()),
    )
    campaigns = campaigns_in_scope(catalog, scope).select("id_campaign")
    return campaigns.join(audit_counts, "id_campaign", "left").fillna(0)
