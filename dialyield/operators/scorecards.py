"""Scores and conversion rates computed from the facts, matching the planning sheets' schemas.

Only connects count as conversions here, so every rate lies between 0 and 100. A period of n days
is the n calendar days that end on the as-of date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero, percent, sum_if
from dialyield.operators.facts import get_row_weight
from dialyield.operators.tiers import FUNNEL_SEGMENT
from dialyield.settings import Product, Staffing
from dialyield.sources.scratch import materialize

PERIOD_DAYS = (90, 30)


def count_conversions(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``connects`` and converted connects (``opps``) per group."""
    connects = get_row_weight(facts) * F.col("is_connect")
    return facts.groupBy(*group_cols).agg(
        F.sum(connects).alias("connects"),
        F.sum(connects * F.col("is_opp")).alias("opps"),
    )


def aggregate_analyst_days(
    facts: DataFrame, agent_directory: DataFrame | None = None
) -> DataFrame:
    """Count conversions by ``email``, product and day.

    An analyst with two accounts may have two rows. Facts without ``email_norm`` get it from
    ``agent_directory``. They are aggregated first, which keeps the join small and bounds the row
    count of even the busiest account by the number of days.
    """
    daily_keys = ("planning_cluster", "call_date")
    if agent_directory is None:
        daily = count_conversions(facts, "email_norm", *daily_keys)
    else:
        daily = count_conversions(facts, "id_agent", *daily_keys).join(
            agent_directory, "id_agent"
        )
    return daily.select(
        F.col("email_norm").alias("email"), *daily_keys, "connects", "opps"
    ).dropna()


def get_scoring_date_range(as_of_dates: Sequence[date]) -> tuple[date, date]:
    """Return the inclusive date range that covers all scoring periods of the as-of dates."""
    return min(as_of_dates) - timedelta(max(PERIOD_DAYS) - 1), max(as_of_dates)


def bucket_dates_by_period(facts: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Round ``call_date`` up to the next period boundary, or set it to null if out of range.

    Daily aggregations then produce a few rows per analyst instead of one for every day worked.
    """
    start, end = get_scoring_date_range(as_of_dates)
    boundaries = sorted(
        {as_of - timedelta(days) for as_of in as_of_dates for days in (0, *PERIOD_DAYS)}
    )
    offsets = np.array([(boundary - start).days for boundary in boundaries], np.int32)
    bucket_offsets = F.lit(
        offsets[np.searchsorted(offsets, range((end - start).days + 1))]
    )
    bucket_date = F.date_add(
        F.lit(start), F.get(bucket_offsets, F.datediff("call_date", F.lit(start)))
    )
    return facts.withColumn("call_date", bucket_date)


def compute_segment_scores(conversion_counts: DataFrame) -> DataFrame:
    """Score funnel segments from ``count_conversions`` output, damping those with few connects."""
    sums = (or_zero(F.sum(measure)).alias(measure) for measure in ("connects", "opps"))
    totals = (
        conversion_counts.dropna(subset=FUNNEL_SEGMENT)
        .groupBy(FUNNEL_SEGMENT)
        .agg(*sums)
    )
    totals = materialize(totals, "segment-totals")
    rate = percent("opps", "connects")
    volume = F.col("connects")
    max_rate, max_volume = totals.agg(F.max(rate), F.max(volume)).first()
    return totals.select(
        FUNNEL_SEGMENT,
        volume.alias("vol_conectadas"),
        F.col("opps").alias("vol_opps"),
        rate.alias("c2o_pct"),
        _compute_damped_score(
            rate, F.lit(max_rate or 0), volume, F.lit(max_volume or 0)
        ).alias("score_ponderado"),
    )


def build_analyst_scorecards(
    analyst_days: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute connects and scores per ``as_of`` date and analyst with calls in the last 90 days."""
    sums = [
        sum_if(_is_within_period(period, F.col("as_of")), measure).alias(
            f"{measure}_{period}"
        )
        for period in PERIOD_DAYS
        for measure in ("connects", "opps")
    ]
    totals = (
        analyst_days.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter(_is_within_period(max(PERIOD_DAYS), F.col("as_of")))
        .groupBy("as_of", "email")
        .agg(*sums)
        .withColumns(
            {f"rate_{n}": percent(f"opps_{n}", f"connects_{n}") for n in PERIOD_DAYS}
        )
    )
    totals = materialize(totals, "analyst-totals")
    metric_cols = [
        f"{measure}_{period}"
        for period in PERIOD_DAYS
        for measure in ("rate", "connects")
    ]
    maxima = totals.groupBy("as_of").agg(
        *(F.max(name).alias(f"peak_{name}") for name in metric_cols)
    )

    def compute_score(period: int) -> Column:
        rate = f"rate_{period}"
        volume = f"connects_{period}"
        return _compute_damped_score(
            F.col(rate), F.col(f"peak_{rate}"), F.col(volume), F.col(f"peak_{volume}")
        )

    # Safe to broadcast: there is only one row of maxima per requested as-of date.
    return totals.join(F.broadcast(maxima), "as_of").select(
        "as_of",
        "email",
        *(
            F.col(f"connects_{period}").alias(f"vol_conectadas_{period}d")
            for period in PERIOD_DAYS
        ),
        *(
            compute_score(period).alias(f"score_ponderado_{period}d")
            for period in PERIOD_DAYS
        ),
    )


def compute_product_rates(
    analyst_days: DataFrame, as_of: date, products: Sequence[Product]
) -> DataFrame:
    """Compute each analyst's percentage of connects converted, per product and period."""

    def compute_rate(product: Product, period: int) -> Column:
        in_scope = (F.col("planning_cluster") == product.name) & _is_within_period(
            period, F.lit(as_of)
        )
        conversion_rate = percent(
            sum_if(in_scope, "opps"), sum_if(in_scope, "connects")
        )
        return conversion_rate.alias(f"{product.rate_column}_{period}d")

    recent = analyst_days.filter(_is_within_period(max(PERIOD_DAYS), F.lit(as_of)))
    return recent.groupBy("email").agg(
        *(compute_rate(p, period) for p in products for period in PERIOD_DAYS)
    )


def compute_rolling_rates(analyst_days: DataFrame, staffing: Staffing) -> DataFrame:
    """Compute rolling conversion counts and a blended rate per analyst, product and day worked."""
    daily = analyst_days.groupBy("email", "planning_cluster", "call_date").agg(
        F.sum("connects").alias("connects"), F.sum("opps").alias("opps")
    )
    window = Window.partitionBy("email", "planning_cluster").orderBy(
        F.unix_date("call_date")
    )
    rolling_sums = {
        f"{measure}_{period}d": F.sum(measure).over(window.rangeBetween(1 - period, 0))
        for period in sorted(PERIOD_DAYS)
        for measure in ("connects", "opps")
    }
    rate_90d, rate_30d = (
        or_zero(F.try_divide(f"opps_{n}d", f"connects_{n}d")) for n in PERIOD_DAYS
    )
    blended_rate = staffing.weight_90d * rate_90d + staffing.weight_30d * rate_30d
    return (
        daily.withColumns(rolling_sums)
        .withColumn("blended_rate", blended_rate)
        .drop("connects", "opps")
    )


def _is_within_period(period: int, as_of: Column) -> Column:
    return F.datediff(as_of, "call_date").between(0, period - 1)


def _compute_damped_score(
    rate: Column, max_rate: Column, volume: Column, max_volume: Column
) -> Column:
    """Return a 0-100 score: the normalised rate times the square root of the normalised volume."""
    return or_zero(
        100 * F.try_divide(rate, max_rate) * F.sqrt(F.try_divide(volume, max_volume))
    )
