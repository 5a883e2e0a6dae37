"""Stage 4: value analysts per campaign and allocate seats to maximize expected opportunities."""

import itertools
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import called_between, is_auto_dial_with_lead
from dialyield.operators import (
    capacity,
    forecasts,
    planning,
    scorecards,
    staffing,
    tiers,
    valuation,
)
from dialyield.operators.allocation import allocate
from dialyield.operators.capacity import SITE_SHIFT
from dialyield.operators.dimensions import first_opportunities
from dialyield.operators.tiers import HISTORIC_QUADRANT, RECENT_QUADRANT
from dialyield.plans.call_log import CallLog
from dialyield.plans.tiering import scoring_facts, build_sheet_elasticity_matrix
from dialyield.settings import DEFAULTS, SCORING_DATE, Settings, Staffing
from dialyield.sources.inputs import Inputs, Source
from dialyield.sources.outputs import Outputs
from dialyield.sources.scratch import frees_scratch, materialize, scratch_scope
from dialyield.validation import require_rows

logger = logging.getLogger(__name__)


def _build_default_offers(analysts: DataFrame, config: Staffing) -> DataFrame:
    seats = capacity.default_seats(analysts.sparkSession, config)
    return valuation.compute_expected_values(analysts, seats, config)


def allocate_default_seats(analysts: DataFrame, config: Staffing) -> DataFrame:
    """Allocate the configured seats to ``analysts``, which must follow the rate sheet schema."""
    require_rows(analysts, "The table of analysts to allocate")
    allocation = allocate(_build_default_offers(analysts, config))
    (objective,) = allocation.select("objective").first()
    logger.info("The allocation expects %.6f opportunities", objective)
    return allocation.drop("objective")


def expected_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute expected opportunities per analyst and campaign from manually entered rates."""
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    return _build_default_offers(sheet, settings.staffing).drop("seats")


def analyst_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the rate sheet's analysts to maximize expected opportunities and log the total."""
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    return allocate_default_seats(sheet, settings.staffing)


def fitted_quadrant_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate using quadrants fitted on the score sheet instead of the supervisors' grades.

    Analysts missing from the score sheet have no quadrant, so they get no uplift.
    """
    inputs = Inputs(spark, source, settings)
    quadrant_cols = [HISTORIC_QUADRANT, RECENT_QUADRANT]
    quadrants = tiers.analyst_quadrants(
        inputs["analyst_score_sheet"], settings.clustering
    )
    rates = inputs["analyst_rate_sheet"].drop(*quadrant_cols)
    analysts = rates.join(quadrants.select("email", *quadrant_cols), "email", "left")
    allocation = allocate_default_seats(analysts, settings.staffing)
    return analysts.select("email", *quadrant_cols).join(allocation, "email")


def allocation_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the optimal allocation's value and used and free seats, per campaign and overall."""
    seats = capacity.default_seats(spark, settings.staffing)
    return staffing.allocation_summary(
        analyst_allocation(spark, source, settings), seats
    )


def allocation_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    weights_90d: Sequence[float] = (0.4, 0.6, 0.8),
    uplifts: Sequence[float] = (0.0, 0.0095, 0.019),
) -> DataFrame:
    """Run the allocation over a grid of recency weights and uplifts for sensitivity analysis."""
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    require_rows(sheet, "The table of analysts to allocate")
    param_grid = itertools.product(map(float, weights_90d), map(float, uplifts))
    scenarios = F.array(
        *(
            F.struct(
                F.lit(n).alias("scenario"),
                F.lit(w).alias("peso_90d"),
                F.lit(u).alias("uplift"),
            )
            for n, (w, u) in enumerate(param_grid, 1)
        )
    )
    by = ["scenario", "peso_90d", "uplift"]
    # A small sheet is read as one partition, so repartition before exploding the scenarios.
    analysts = valuation.clean_rates(sheet, settings.staffing.products).repartition(
        "email"
    )
    offers = valuation.compute_expected_values(
        analysts.select("*", F.inline(scenarios)),
        capacity.default_seats(spark, settings.staffing),
        settings.staffing,
        by,
        weights=(F.col("peso_90d"), 1 - F.col("peso_90d")),
        uplift=F.col("uplift"),
    )
    return allocate(offers, by)


def rate_sheet_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rate sheet values that are treated as zero, or are suspicious but still used."""
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    return valuation.audit_rates(sheet, settings.staffing.products)


def missing_rate_estimates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate missing analyst rates, which the allocation would otherwise treat as zero."""
    sheet = Inputs(spark, source, settings)["analyst_rate_sheet"]
    return valuation.estimate_missing_rates(sheet, settings.staffing.products)


def _build_site_seat_plan(inputs: Inputs) -> DataFrame:
    return capacity.build_seat_plan(
        inputs["capacity_plan"], inputs.settings.staffing.products
    )


def _load_rostered_analysts(inputs: Inputs, by: Sequence[str]) -> DataFrame:
    sheet = valuation.clean_rates(
        inputs["analyst_rate_sheet"], inputs.settings.staffing.products
    )
    return staffing.get_rostered_analysts(inputs["shift_roster"], sheet, by)


def _build_shift_offers(
    inputs: Inputs, seats: DataFrame, by: Sequence[str]
) -> DataFrame:
    return valuation.compute_expected_values(
        _load_rostered_analysts(inputs, by), seats, inputs.settings.staffing, by
    )


def seat_plan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive seats and connects per head by shift and campaign from each site's capacity plan.

    Invalid rows are written to ``invalid_capacity_rows`` with the rejection reason.
    """
    inputs = Inputs(spark, source, settings)
    outputs = Outputs(spark, output)
    invalid_rows = capacity.invalid_plan_rows(
        inputs["capacity_plan"], settings.staffing.products
    )
    if count := outputs.replace("invalid_capacity_rows", invalid_rows).count():
        logger.warning(
            "%d capacity rows are invalid; they are listed in %s", count, outputs.folder
        )
    return _build_site_seat_plan(inputs)


def observed_capacity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute capacity metrics per product and month to replace manually configured constants."""
    call_log = CallLog(spark, source, settings)
    return capacity.observed_capacity(
        call_log.attempts(is_auto_dial_with_lead(call_log.scope))
    )


def shift_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Solve one allocation per site and shift, using that shift's roster and seat plan."""
    inputs = Inputs(spark, source, settings)
    return allocate(
        _build_shift_offers(inputs, _build_site_seat_plan(inputs), SITE_SHIFT),
        SITE_SHIFT,
    )


@frees_scratch
def pooled_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Solve one allocation per shift, pooling analysts and seats across all sites."""
    inputs = Inputs(spark, source, settings)
    by = ["shift"]
    offers = _build_shift_offers(
        inputs, staffing.aggregate_seats(_build_site_seat_plan(inputs), by), by
    )
    return allocate(offers, by, task_limit=0)


def seat_marginal_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the marginal gain from adding a seat and the marginal loss from removing one."""
    inputs = Inputs(spark, source, settings)
    seats = _build_site_seat_plan(inputs)
    offers = _build_shift_offers(inputs, seats, SITE_SHIFT)
    return staffing.compute_seat_marginal_values(
        offers, allocate(offers, SITE_SHIFT), seats, SITE_SHIFT
    )


@frees_scratch
def reallocation_gain(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
    days: int = 30,
) -> DataFrame:
    """Compare the recently observed allocation with the optimum for the same analysts and seats."""
    call_log = CallLog(spark, source, settings)
    config = settings.staffing
    attempts = call_log.attempts(
        called_between(as_of - timedelta(days - 1), as_of, call_log.scope)
    )
    current = staffing.get_current_campaigns(
        attempts, call_log.agents(), config.products
    )
    analysts = materialize(
        call_log["analyst_rate_sheet"].join(current, "email"), "seated-analysts"
    )
    headcounts = analysts.groupBy(F.col("current_campaign").alias("campaign")).agg(
        F.count("*").alias("seats")
    )
    seats = (
        capacity.default_seats(spark, config).drop("seats").join(headcounts, "campaign")
    )
    offers = valuation.compute_expected_values(
        analysts, seats, config, by=["current_campaign"]
    )
    current_values = offers.filter(
        F.col("campaign") == F.col("current_campaign")
    ).select(
        "email", "current_campaign", F.col("expected_value").alias("current_value")
    )
    return current_values.join(allocate(offers, task_limit=0), "email")


def staffing_from_call_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Score, cluster and allocate analysts from the raw logs, without any manual sheets."""
    call_log = CallLog(spark, source, settings)
    outputs = Outputs(spark, output)
    with scratch_scope(spark):
        facts = outputs.replace("scoring_facts", scoring_facts(call_log, [as_of]))
        analyst_days = scorecards.aggregate_analyst_days(
            scorecards.bucket_dates_by_period(facts, [as_of]), call_log.agents()
        )
        analyst_days = materialize(analyst_days, "analyst-days")
        scores = scorecards.build_analyst_scorecards(analyst_days, [as_of]).select(
            "email", "score_ponderado_90d", "score_ponderado_30d", "vol_conectadas_30d"
        )
        quadrants = tiers.analyst_quadrants(scores, settings.clustering)
        rates = scorecards.compute_product_rates(
            analyst_days, as_of, settings.staffing.products
        )
        analysts = materialize(quadrants.join(rates, "email"), "analysts")
        allocation = allocate_default_seats(analysts, settings.staffing)
        plan = analysts.select(*quadrants.columns).join(allocation, "email")
        return outputs.replace("staffing_plan", plan)


@frees_scratch
def elasticity_first_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign top-ranked analysts first to the segments whose conversion depends most on skill."""
    call_log = CallLog(spark, source, settings)
    analysts = planning.rank_analysts(call_log["analyst_rate_sheet"], settings.staffing)
    peak_seats = planning.count_peak_seats(
        call_log["capacity_plan"], settings.staffing.products
    )
    seats_to_fill = min(peak_seats, call_log["analyst_rate_sheet"].count())
    return planning.allocate_seats_by_elasticity(
        analysts, build_sheet_elasticity_matrix(call_log), seats_to_fill
    )


@frees_scratch
def joint_cutoff_staffing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly optimize seats and attempt limits per product for each site and shift."""
    call_log = CallLog(spark, source, settings)
    return planning.optimize_limits_and_seats(
        call_log.unique_facts(is_auto_dial_with_lead(call_log.scope))
        .numbered()
        .build(),
        call_log["capacity_plan"],
        _load_rostered_analysts(call_log, SITE_SHIFT),
        settings.staffing,
    )


def forecast_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the configured weights and penalty against analysts' actual monthly conversions."""
    call_log = CallLog(spark, source, settings)
    config = settings.staffing
    is_staffed = F.col("planning_cluster").isin(
        [product.name for product in config.products]
    )
    connects = forecasts.with_conversion_day(
        call_log.unique_facts(is_staffed & (F.col("is_connect") == 1)),
        first_opportunities(call_log.funnel, call_log.scope),
    )
    return forecasts.compute_forecast_errors(
        connects.with_agents(call_log.agents()).rows, config
    )
