"""Conversion reports that join the call log to the sales funnel.

Each report pre-aggregates the log to a few rows per lead to avoid skew in later stages.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyield.operators.attempts import ATTEMPT_ID, DIAL_ORDER, deduplicate_attempts
from dialyield.operators.dimensions import user_keys_by_email
from dialyield.operators.skew import skew_join
from dialyield.sources.scratch import materialize


def channel_funnel(
    leads: DataFrame, attempts: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Count total, dialled, connected and converted leads per channel and monthly cohort."""
    first_calls = attempts.groupBy("id_lead").agg(
        F.min("call_date").alias("first_dial"),
        F.min(F.when(F.col("is_connect") == 1, F.col("call_date"))).alias(
            "first_connect"
        ),
    )
    conversions = opportunities.groupBy("id_lead").agg(
        F.max("step_date").alias("last_opportunity")
    )
    return (
        leads.join(first_calls, "id_lead", "left")
        .join(conversions, "id_lead", "left")
        .groupBy(
            "company_report_origin",
            F.trunc("prospect_date", "month").alias("cohort_month"),
        )
        .agg(
            F.count("*").alias("leads"),
            F.count("first_dial").alias("dialled"),
            F.count("first_connect").alias("connected"),
            F.count("last_opportunity").alias("opportunities"),
            F.count_if(F.col("last_opportunity") >= F.col("first_connect")).alias(
                "converted_after_connect"
            ),
        )
    )


def last_touch(
    opportunities: DataFrame, facts: DataFrame, agents: DataFrame
) -> DataFrame:
    """Attribute each first opportunity to the lead's latest connect on or before its date."""
    detail_cols = ("planning_cluster", "id_agent", "call_date")
    call = F.struct(*DIAL_ORDER, *detail_cols)
    dials = deduplicate_attempts(
        facts, "id_lead", "ts_started", "is_connect", *detail_cols
    )
    daily_calls = dials.groupBy(
        "id_lead", F.col("call_date").alias("first_opp_date")
    ).agg(
        F.count("*").alias("touches"),
        F.max(F.when(F.col("is_connect") == 1, call)).alias("call"),
    )
    join_keys = ["id_lead", "first_opp_date"]
    opportunities = materialize(opportunities, "opportunities")
    opportunity_days = (
        opportunities.select(*join_keys).distinct().withColumn("touches", F.lit(0))
    )
    # The default window frame includes all rows with the same date.
    cumulative_window = Window.partitionBy("id_lead").orderBy("first_opp_date")
    attributed = (
        daily_calls.unionByName(opportunity_days, allowMissingColumns=True)
        .withColumns(
            {
                "is_opportunity_day": F.col("touches") == 0,
                "touches": F.sum("touches").over(cumulative_window),
                "call": F.max("call").over(cumulative_window),
            }
        )
        .filter("is_opportunity_day")
        .select(*join_keys, "touches", "call.*")
    )
    attributed = materialize(attributed, "credited-calls")
    with_emails = skew_join(
        attributed, agents.select("id_agent", "email_norm"), ["id_agent"]
    )
    return skew_join(opportunities, with_emails, join_keys).select(
        *opportunities.columns,
        "touches",
        ATTEMPT_ID,
        "planning_cluster",
        "email_norm",
        F.datediff("first_opp_date", "call_date").alias("lag_days"),
    )


def converter_credit(
    opportunities: DataFrame,
    connects: DataFrame,
    agents: DataFrame,
    warehouse_users: DataFrame,
) -> DataFrame:
    """Count converted leads per converter email, split by who connected by the conversion date."""
    emails = warehouse_users.select(
        F.col("sk_user").alias("sk_user_conversion"),
        F.lower("email").alias("email_norm"),
    )
    opportunities = materialize(opportunities, "opportunities")
    conversions = skew_join(opportunities, emails, ["sk_user_conversion"])
    calls = connects.groupBy("id_lead", "id_agent").agg(
        F.min("call_date").alias("call_date")
    )
    calls_with_agents = skew_join(calls, agents, ["id_agent"], like=connects)
    # Union and aggregate to match conversions to calls by lead and email without a join.
    matched = (
        conversions.unionByName(calls_with_agents, allowMissingColumns=True)
        .groupBy("id_lead", "email_norm")
        .agg(
            F.min("first_opp_date").alias("converted"),
            F.min("call_date").alias("own_call"),
        )
        .dropna(subset="converted")
    )
    first_connects = connects.groupBy("id_lead").agg(
        F.min("call_date").alias("any_call")
    )
    conversion_date = F.col("converted")
    reached_by = (
        F.when(
            F.col("email_norm").isNotNull() & (F.col("own_call") <= conversion_date),
            "own",
        )
        .when(F.col("any_call") <= conversion_date, "other")
        .otherwise("no")
    )
    counts = (
        skew_join(matched, first_connects, ["id_lead"], like=opportunities)
        .groupBy("email_norm")
        .agg(
            F.count("*").alias("converted_leads"),
            *(
                F.count_if(reached_by == kind).alias(f"{kind}_connect")
                for kind in ("own", "other", "no")
            ),
        )
    )
    return counts.join(
        user_keys_by_email(warehouse_users), "email_norm", "left"
    ).select("email_norm", "sk_user", *counts.columns[1:])


def conversion_survival(
    attempts: DataFrame, opportunities: DataFrame, end_date: date
) -> DataFrame:
    """Estimate Kaplan-Meier cumulative conversion per product, by days since the first dial.

    Leads that haven't converted by ``end_date`` are right-censored.
    """
    subjects = (
        attempts.filter(F.col("call_date") <= end_date)
        .groupBy("id_lead", "planning_cluster")
        .agg(F.min("call_date").alias("start"))
    )
    # The collected set stays small: at most one entry per calendar day.
    opportunity_dates = (
        opportunities.filter(F.col("first_opp_date") <= end_date)
        .groupBy("id_lead")
        .agg(F.collect_set("first_opp_date").alias("dates"))
    )
    conversion_date = F.array_min(F.filter("dates", lambda day: day >= F.col("start")))
    duration = F.datediff(F.coalesce("conversion", F.lit(end_date)), "start").alias(
        "duration_days"
    )
    event_counts = (
        subjects.join(opportunity_dates, "id_lead", "left")
        .withColumn("conversion", conversion_date)
        .groupBy("planning_cluster", duration)
        .agg(F.count("*").alias("ended"), F.count("conversion").alias("converted"))
    )
    duration_window = Window.partitionBy("planning_cluster").orderBy("duration_days")
    at_risk = F.sum("ended").over(duration_window.orderBy(F.desc("duration_days")))
    survival = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        duration_window
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "planning_cluster",
        "duration_days",
        "at_risk",
        "converted",
        (F.col("ended") - F.col("converted")).alias("censored"),
        (1 - survival).alias("converted_share"),
    )
