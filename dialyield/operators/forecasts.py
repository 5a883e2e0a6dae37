"""Monthly backtest of the allocation's opportunity forecast."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero
from dialyield.operators.facts import FactBuilder
from dialyield.settings import Staffing

# Maximum number of month starts within the 90 days after a call.
_RATE_WINDOW_MONTHS = 4


def with_conversion_day(builder: FactBuilder, opportunities: DataFrame) -> FactBuilder:
    """Add ``converts_on``: the lead's first opportunity date on or after the call date."""
    # The date range bounds the size of each lead's collected set.
    opp_dates = opportunities.groupBy("id_lead").agg(
        F.collect_set("first_opp_date").alias("dates")
    )
    upcoming_dates = F.filter("dates", lambda opp_date: opp_date >= F.col("call_date"))
    rows = builder.split.attach(builder.rows, opp_dates).withColumn(
        "converts_on", F.array_min(upcoming_dates)
    )
    return replace(builder, rows=rows.drop("dates"))


def compute_forecast_errors(connects: DataFrame, staffing: Staffing) -> DataFrame:
    """Compare opportunities forecast from analysts' past rates with actuals, per product and month.

    To avoid look-ahead bias, past rates count only conversions from before the forecast month.
    """
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(_RATE_WINDOW_MONTHS)))
    exploded_connects = connects.dropna(subset="email_norm").withColumn(
        "months_on", month_offset
    )
    month = F.add_months(F.trunc("call_date", "month"), F.col("months_on"))
    in_month = F.col("months_on") == 0

    def in_lookback(days: int) -> Column:
        return F.datediff(month, "call_date").between(1, days)

    def trailing_rate(days: int) -> Column:
        conversions = F.count_if(in_lookback(days) & (F.col("converts_on") < month))
        return or_zero(F.try_divide(conversions, F.count_if(in_lookback(days))))

    blended_rate = staffing.weight_90d * trailing_rate(
        90
    ) + staffing.weight_30d * trailing_rate(30)
    analyst_forecasts = exploded_connects.groupBy(
        "planning_cluster", month.alias("call_month"), "email_norm"
    ).agg(
        F.count_if(in_month).alias("connects"),
        F.some(in_lookback(90)).alias("is_rated"),
        (F.count_if(in_month) * blended_rate * staffing.penalty).alias("forecast"),
        F.count_if(in_month & F.col("converts_on").isNotNull()).alias("actual"),
    )
    return (
        analyst_forecasts.filter(F.col("connects") > 0)
        .groupBy("planning_cluster", "call_month")
        .agg(
            F.count("*").alias("analysts"),
            F.count_if(~F.col("is_rated")).alias("unrated_analysts"),
            F.sum("connects").alias("connects"),
            F.sum("forecast").alias("opps_forecast"),
            F.sum("actual").alias("opps_actual"),
            F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("absolute_error"),
        )
    )
