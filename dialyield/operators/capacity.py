"""Compute seats and expected connects per head from a capacity plan or the dial log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.numeric import is_finite, or_zero
from dialyield.operators.attempts import count_attempts
from dialyield.settings import Product, Staffing
from dialyield.sources.inputs import literal_table
from dialyield.sources.schemas import get_schema_ddl

SITE_SHIFT = ["id_site", "shift"]

_PLAN_METRICS = ("hcs_totais", "topo_leads", "spin_medio", "hit_rate", "pct_volume_sse")


def connects_per_head() -> Column:
    """Compute expected connects per seat: leads * dials per lead * hit rate / seats."""
    connects = F.col("topo_leads") * F.col("spin_medio") * F.col("hit_rate")
    return F.try_divide(connects, "hcs_totais").alias("con_hc")


def _plan_validation_error(products: Sequence[Product]) -> Column:
    is_known_product = F.col("macro_product").isin(
        [product.name for product in products]
    )
    error = F.when(~is_known_product.eqNullSafe(True), "unknown product")
    for name in _PLAN_METRICS:
        metric = F.col(name)
        is_invalid = metric.isNotNull() & ~(
            is_finite(metric.cast("double")) & (metric >= 0)
        )
        error = error.when(is_invalid, f"{name} is negative or not finite")
    return error.when(F.col("pct_volume_sse") > 1, "pct_volume_sse is above 1")


def invalid_plan_rows(plan: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Return the capacity plan rows that fail validation, with the reason in ``problem``."""
    return plan.withColumn("problem", _plan_validation_error(products)).dropna(
        subset="problem"
    )


def staffed_plan_rows(plan: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Return the valid capacity plan rows that have seats."""
    return plan.filter(
        _plan_validation_error(products).isNull() & (F.col("hcs_totais") > 0)
    )


def build_seat_plan(plan: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Compute seats and connects per head for each site, shift and campaign.

    A specialist queue gets its share of the product's seats, rounded half to even.
    """
    seats = F.col("hcs_totais")

    def split_seats(product: Product) -> Column:
        campaign_seats = {product.campaign: seats}
        if product.specialist_campaign:
            specialist_seats = F.rint(seats * or_zero("pct_volume_sse")).cast("int")
            campaign_seats = {
                product.specialist_campaign: specialist_seats,
                product.campaign: seats - specialist_seats,
            }
        rows = (
            F.struct(F.lit(c).alias("campaign"), n.alias("seats"))
            for c, n in campaign_seats.items()
        )
        return F.when(F.col("macro_product") == product.name, F.array(*rows))

    return staffed_plan_rows(plan, products).select(
        *SITE_SHIFT,
        F.inline(F.coalesce(*map(split_seats, products))),
        connects_per_head(),
    )


def default_seats(spark: SparkSession, staffing: Staffing) -> DataFrame:
    """Seats and connects per head for each campaign, from the settings instead of a site's plan."""
    plan_rows = [
        (
            None,
            None,
            p.name,
            p.seats,
            p.leads,
            p.dials_per_lead,
            p.hit_rate,
            p.specialist_share,
        )
        for p in staffing.products
    ]
    seat_plan = build_seat_plan(
        literal_table(spark, plan_rows, get_schema_ddl("capacity_plan")),
        staffing.products,
    )

    def apply_overrides(
        name: str, data_type: str, overrides: Mapping[str, float]
    ) -> Column:
        override_exprs = (
            F.when(F.col("campaign") == c, value) for c, value in overrides.items()
        )
        return F.coalesce(*override_exprs, name).cast(data_type).alias(name)

    return seat_plan.select(
        "campaign",
        apply_overrides("seats", "int", staffing.seats),
        apply_overrides("con_hc", "double", staffing.connects_per_head),
    )


def observed_capacity(attempts: DataFrame) -> DataFrame:
    """Compute capacity plan metrics from the dial log, per product and month."""
    keys = ["macro_product", "call_month"]
    monthly_df = attempts.withColumn("call_month", F.trunc("call_date", "month"))
    # Duplicate deliveries don't affect distinct counts, so no deduplication is needed.
    distinct_counts = monthly_df.groupBy(*keys).agg(
        F.count_distinct("id_lead").alias("topo_leads"),
        F.count_distinct("id_agent").alias("hcs_totais"),
    )
    metrics = (
        count_attempts(monthly_df, *keys)
        .join(distinct_counts, keys)
        .withColumns(
            {
                "spin_medio": F.try_divide("attempts", "topo_leads"),
                "hit_rate": F.col("connects") / F.col("attempts"),
            }
        )
    )
    return metrics.select(
        *keys,
        "attempts",
        "topo_leads",
        "hcs_totais",
        "spin_medio",
        "hit_rate",
        connects_per_head(),
    )
