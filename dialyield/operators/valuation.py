"""Compute expected opportunities per analyst and campaign from conversion rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.calls import grade_matches
from dialyield.functions.numeric import flag, is_finite, or_zero, parse_number
from dialyield.operators.skew import skew_join
from dialyield.operators.tiers import HISTORIC_QUADRANT, RECENT_QUADRANT
from dialyield.settings import Product, Staffing
from dialyield.validation import require_columns


def _get_rate_columns(products: Sequence[Product]) -> list[str]:
    return [
        f"{product.rate_column}_{days}d" for product in products for days in (90, 30)
    ]


def clean_rates(rate_sheet: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Parse the rate sheet's percentages as numbers; unparseable or non-finite values become null."""
    dtypes = dict(rate_sheet.dtypes)
    rate_cols = _get_rate_columns(products)
    require_columns(rate_sheet, rate_cols, "The rate sheet")

    def parse_rate(name: str) -> Column:
        if dtypes[name] == "double":
            return F.when(is_finite(name), F.col(name))
        return parse_number(name)

    return rate_sheet.withColumns({name: parse_rate(name) for name in rate_cols})


def audit_rates(rate_sheet: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Count cells per rate column and validation status, with the minimum value as an example."""
    cells = rate_sheet.unpivot([], _get_rate_columns(products), "rate_column", "typed")
    parsed_rate = parse_number("typed")
    status = (
        F.when(parsed_rate.between(0, 100), "usable")
        .when(parsed_rate.isNotNull(), "out_of_range")
        .when(F.col("typed").rlike(r"\S"), "unreadable")
        .otherwise("blank")
    )
    return cells.groupBy("rate_column", status.alias("verdict")).agg(
        F.count("*").alias("cells"), F.min("typed").alias("example")
    )


def blend_rates(
    rate_sheet: DataFrame,
    staffing: Staffing,
    weights: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add each product's ``rate_column`` as a weighted sum of its 90-day and 30-day rates.

    The result is in opportunities per connect. Missing or unparseable rates count as 0 and the
    weights are not renormalized, so missing data lowers the analyst's blended rate.
    """
    weight_90d, weight_30d = weights or (staffing.weight_90d, staffing.weight_30d)
    return clean_rates(rate_sheet, staffing.products).withColumns(
        {
            prefix: (
                weight_90d * or_zero(f"{prefix}_90d")
                + weight_30d * or_zero(f"{prefix}_30d")
            )
            / 100
            for prefix in (product.rate_column for product in staffing.products)
        }
    )


def is_uplift_eligible(staffing: Staffing) -> Column:
    """Return whether either quadrant qualifies the analyst for the specialist campaign uplift."""
    pattern = staffing.eligible_grades
    return grade_matches(HISTORIC_QUADRANT, pattern) | grade_matches(
        RECENT_QUADRANT, pattern
    )


def compute_expected_values(
    analysts: DataFrame,
    seats: DataFrame,
    staffing: Staffing,
    by: Sequence[str] = (),
    *,
    weights: tuple[Column, Column] | None = None,
    uplift: Column | None = None,
) -> DataFrame:
    """Return one row per analyst and campaign, with ``seats`` and ``expected_value``.

    ``analysts`` has the rate sheet schema and ``seats`` has the seat plan schema. The ``by`` columns
    of ``analysts`` are retained, and those also in ``seats`` are used as join keys. Campaigns missing
    from the plan have null seats and expected value. ``weights`` and ``uplift`` override the values
    in ``staffing`` with per-row expressions.
    """
    campaign_structs = [
        F.struct(
            F.lit(campaign).alias("campaign"),
            F.lit(campaign == product.specialist_campaign).alias("is_specialist"),
            F.col(product.rate_column).alias("blended_rate"),
        )
        for product in staffing.products
        for campaign in filter(None, (product.specialist_campaign, product.campaign))
    ]
    analyst_rates = (
        blend_rates(analysts, staffing, weights)
        .withColumn("is_eligible_sse", is_uplift_eligible(staffing))
        .select(*by, "email", "is_eligible_sse", F.inline(F.array(*campaign_structs)))
    )
    uplift_flag = flag(F.col("is_specialist") & F.col("is_eligible_sse"))
    rate = F.col("blended_rate") + uplift_flag * (
        staffing.uplift if uplift is None else uplift
    )
    expected_value = (rate * F.col("con_hc") * staffing.penalty).alias("expected_value")
    join_keys = [name for name in (*by, "campaign") if name in seats.columns]
    return skew_join(analyst_rates, seats, join_keys).select(
        *by,
        "email",
        "campaign",
        "is_eligible_sse",
        "blended_rate",
        expected_value,
        "seats",
    )


def estimate_missing_rates(
    rate_sheet: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Impute missing or unparseable 90-day rates from the analyst's mean rate in other products.

    Fits one least-squares linear regression per product. Falls back to the product's mean rate when
    the regression cannot be fitted or applied.
    """

    def build_observation(product: Product) -> Column:
        other_rates = [
            F.col(f"{other.rate_column}_90d") for other in products if other != product
        ]
        non_null_count = sum((flag(rate.isNotNull()) for rate in other_rates), F.lit(0))
        return F.struct(
            F.lit(product.name).alias("macro_product"),
            F.col(f"{product.rate_column}_90d").alias("rate"),
            F.try_divide(
                sum(map(or_zero, other_rates), F.lit(0)), non_null_count
            ).alias("elsewhere"),
        )

    observations = F.inline(F.array(*map(build_observation, products)))
    rates = clean_rates(rate_sheet, products).select("email", observations)
    predictor = F.when(F.col("rate").isNotNull(), F.col("elsewhere"))
    coefficients = rates.groupBy("macro_product").agg(
        F.when(
            F.min(predictor) < F.max(predictor), F.regr_slope("rate", "elsewhere")
        ).alias("slope"),
        F.regr_intercept("rate", "elsewhere").alias("intercept"),
        F.avg("rate").alias("mean_rate"),
    )
    estimate = F.coalesce(
        F.col("intercept") + F.col("slope") * F.col("elsewhere"), "mean_rate"
    )
    # The coefficients are safe to broadcast: there is one row per configured product.
    return (
        rates.filter(F.col("rate").isNull())
        .join(F.broadcast(coefficients), "macro_product")
        .select("email", "macro_product", estimate.alias("estimated_c2o_pct"))
    )
