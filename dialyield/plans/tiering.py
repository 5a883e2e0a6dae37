"""Stage 3: score and cluster segments and analysts, and measure how skill affects conversion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import called_between, is_automatic
from dialyield.functions.local_time import weekly_dates
from dialyield.operators import elasticity, scorecards, tiers, valuation
from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.operators.clustering import cluster_points
from dialyield.operators.facts import COPIES_COLUMN
from dialyield.operators.tiers import (
    FUNNEL_SEGMENT,
    HISTORIC_QUADRANT,
    RECENT_QUADRANT,
    TIER,
)
from dialyield.plans.call_log import CallLog
from dialyield.settings import DEFAULTS, SCORING_DATE, Settings
from dialyield.sources.inputs import Inputs, Source
from dialyield.sources.scratch import frees_scratch, materialize


def _build_agent_facts(call_log: CallLog, condition: Column) -> DataFrame:
    """Build weighted facts for analyst rates from the attempts matching ``condition``.

    Only connects are shuffled and joined to the funnel. Other attempts are needed only to
    identify active analysts.
    """
    is_connect = F.col("is_connect") == 1
    columns = (
        "id_agent",
        "planning_cluster",
        "call_date",
        "is_connect",
        "is_opp",
        COPIES_COLUMN,
    )
    connects = (
        call_log.facts(condition & is_connect).with_opportunities(call_log.funnel).rows
    )
    non_connects = call_log.attempts(condition & ~is_connect).withColumns(
        {"is_opp": F.lit(0), COPIES_COLUMN: F.lit(1)}
    )
    return connects.select(*columns).union(non_connects.select(*columns))


def scoring_facts(call_log: CallLog, dates: Sequence[date]) -> DataFrame:
    """Return the weighted facts used to score analysts as of the given dates."""
    return _build_agent_facts(
        call_log,
        called_between(*scorecards.get_scoring_date_range(dates), call_log.scope),
    )


def _aggregate_scoring_days(call_log: CallLog, dates: Sequence[date]) -> DataFrame:
    facts = scoring_facts(call_log, dates)
    return scorecards.aggregate_analyst_days(
        scorecards.bucket_dates_by_period(facts, dates), call_log.agents()
    )


def segment_tiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the funnel segments in the planners' sheet into performance tiers."""
    sheet = Inputs(spark, source, settings)["segment_sheet"]
    return tiers.segment_tiers(sheet, settings.clustering)


def analyst_quadrants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the analysts in the score sheet separately by 90-day and 30-day score."""
    sheet = Inputs(spark, source, settings)["analyst_score_sheet"]
    return tiers.analyst_quadrants(sheet, settings.clustering)


def cluster_count_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_groups: int = 8,
) -> DataFrame:
    """Cluster analyst scores for k from 2 to ``max_groups`` to check whether k=4 is a good fit."""
    sheet = Inputs(spark, source, settings)["analyst_score_sheet"]
    group_counts = range(2, max_groups + 1)
    return tiers.sweep_group_counts(
        sheet, "score_ponderado_90d", group_counts, settings.clustering
    )


def analyst_skill_profiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster analysts using all their product rates as features to identify specialists."""
    rename_map = {
        product.rate_column: f"rate_{product.name.rpartition('_')[2].lower()}"
        for product in settings.staffing.products
    }
    rate_cols = sorted(rename_map.values())
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    blended_rates = valuation.blend_rates(sheet, settings.staffing).withColumnsRenamed(
        rename_map
    )
    analysts = materialize(blended_rates.select("email", *rate_cols), "blended-rates")
    return analysts.withColumn(
        "profile", cluster_points(analysts, rate_cols, settings.clustering)
    )


def segment_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each funnel segment by its conversion rate in the call log, penalizing low volume."""
    call_log = CallLog(spark, source, settings)
    connects = (
        call_log.facts(F.col("is_connect") == 1)
        .with_opportunities(call_log.funnel)
        .rows
    )
    lead_counts = scorecards.count_conversions(connects, "id_lead")
    # Left join so that a segment still gets a row even if none of its leads connected.
    return scorecards.compute_segment_scores(
        call_log.dialled_context().join(lead_counts, "id_lead", "left")
    )


def analyst_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Score each analyst from the call log over the last 90 and 30 days."""
    analyst_days = _aggregate_scoring_days(CallLog(spark, source, settings), [as_of])
    return scorecards.build_analyst_scorecards(analyst_days, [as_of]).drop("as_of")


def analyst_product_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Compute each analyst's 90-day and 30-day conversion rates for the staffed products."""
    analyst_days = _aggregate_scoring_days(CallLog(spark, source, settings), [as_of])
    return scorecards.compute_product_rates(
        analyst_days, as_of, settings.staffing.products
    )


def analyst_rolling_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling conversion rates per analyst and product, blended as in the allocation."""
    call_log = CallLog(spark, source, settings)
    analyst_days = scorecards.aggregate_analyst_days(
        _build_agent_facts(call_log, is_automatic(call_log.scope)), call_log.agents()
    )
    return scorecards.compute_rolling_rates(analyst_days, settings.staffing)


def quadrant_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    first: date = date(2025, 10, 12),
    last: date = date(2026, 1, 11),
) -> DataFrame:
    """Refit the analyst quadrants for each week and report moves between quadrants."""
    dates = weekly_dates(first, last)
    analyst_days = _aggregate_scoring_days(CallLog(spark, source, settings), dates)
    return tiers.fit_weekly_quadrants(
        scorecards.build_analyst_scorecards(analyst_days, dates), settings.clustering
    )


@frees_scratch
def labelled_attempts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Fit tiers and quadrants on the call log and label every attempt with them."""
    call_log = CallLog(spark, source, settings)
    builder = (
        call_log.facts()
        .with_opportunities(call_log.funnel)
        .numbered()
        .with_context(call_log.funnel)
    )
    facts = (
        builder.with_agents(call_log.agents())
        .build()
        .select(
            ATTEMPT_ID,
            F.col("n_tentativa").cast("int"),
            "id_lead",
            FUNNEL_SEGMENT,
            "email_norm",
            "is_connect",
            "is_opp",
            "planning_cluster",
            "call_date",
        )
    )
    facts = materialize(facts, "facts")
    segments = scorecards.compute_segment_scores(
        scorecards.count_conversions(facts, FUNNEL_SEGMENT)
    )
    analyst_days = scorecards.aggregate_analyst_days(
        scorecards.bucket_dates_by_period(facts, [as_of])
    )
    analysts = scorecards.build_analyst_scorecards(analyst_days, [as_of])
    attempts = facts.drop("planning_cluster", "call_date")
    labelled = tiers.label_attempts(
        attempts,
        tiers.segment_tiers(segments, settings.clustering),
        tiers.analyst_quadrants(analysts, settings.clustering),
    )
    return labelled.select(*attempts.columns, TIER, HISTORIC_QUADRANT, RECENT_QUADRANT)


def build_sheet_elasticity_matrix(call_log: CallLog) -> DataFrame:
    """Build the elasticity matrix using segment sheet tiers and rate sheet quadrants."""
    segment_sheet = tiers.segment_tiers(
        call_log["segment_sheet"], call_log.settings.clustering
    )
    # Join quadrants to the agent accounts first to avoid an extra join on the attempts.
    agents = call_log.agents().select("id_agent", "email_norm")
    agent_quadrants = tiers.with_quadrants(agents, call_log["analyst_rate_sheet"])
    facts = (
        call_log.facts()
        .with_opportunities(call_log.funnel)
        .with_context(call_log.funnel)
        .with_agents(agent_quadrants)
    )
    attempts = facts.rows.select(
        ATTEMPT_ID,
        "id_lead",
        "is_connect",
        "is_opp",
        COPIES_COLUMN,
        FUNNEL_SEGMENT,
        HISTORIC_QUADRANT,
        RECENT_QUADRANT,
    )
    return elasticity.elasticity_matrix(tiers.with_tiers(attempts, segment_sheet))


def elasticity_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute conversion rates per funnel segment, tier and analyst quadrant."""
    return build_sheet_elasticity_matrix(CallLog(spark, source, settings))


@frees_scratch
def learnt_elasticity_matrix(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Build the elasticity matrix with tiers and quadrants fitted on the call log, not sheets."""
    return elasticity.elasticity_matrix(
        labelled_attempts(spark, source, settings, as_of)
    )


def elasticity_gap(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    threshold_pp: float | None = None,
) -> DataFrame:
    """Rank funnel segments by the conversion gap between top-half and bottom-half analysts."""
    matrix = build_sheet_elasticity_matrix(CallLog(spark, source, settings))
    return elasticity.elasticity_gap(matrix, threshold_pp)
