"""Build staffing allocation inputs and analyse the solver's results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero
from dialyield.operators.allocation import NOT_ALLOCATED
from dialyield.operators.attempts import count_attempts
from dialyield.operators.skew import skew_join
from dialyield.settings import Product

TOTAL = "Total"


def get_rostered_analysts(
    roster: DataFrame, rate_sheet: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the roster, deduplicated on ``by`` and email, to the rate sheet."""
    roster_emails = roster.select(*by, F.lower("email").alias("email")).dropna(
        subset="email"
    )
    return skew_join(
        roster_emails.distinct(), rate_sheet, ["email"], "inner", like=roster_emails
    )


def aggregate_seats(seats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum planned seats per ``by`` and campaign, with seat-weighted mean connects per analyst."""
    return (
        seats.filter(F.col("seats") > 0)
        .groupBy(*by, "campaign")
        .agg(
            F.sum("seats").alias("seats"),
            (F.sum(F.col("seats") * F.col("con_hc")) / F.sum("seats")).alias("con_hc"),
        )
    )


def get_current_campaigns(
    attempts: DataFrame, agent_directory: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return the regular campaign of the most dialled product for each ``email``.

    Ties are broken by product name.
    """
    products = sorted(products, key=lambda product: product.name)
    product = F.col("planning_cluster")
    agent_attempts = attempts.filter(product.isin([p.name for p in products])).dropna(
        subset="id_agent"
    )
    agent_counts = count_attempts(agent_attempts, "id_agent", "planning_cluster")
    dial_counts = F.array(
        *(F.sum(F.when(product == p.name, F.col("attempts"))) for p in products)
    )
    top_position = F.array_position(dial_counts, F.array_max(dial_counts)).cast("int")
    campaign = F.element_at(F.lit([p.campaign for p in products]), top_position)
    return (
        agent_counts.join(agent_directory.dropna(subset="email_norm"), "id_agent")
        .groupBy(F.col("email_norm").alias("email"))
        .agg(campaign.alias("current_campaign"))
    )


def allocation_summary(assignment: DataFrame, seats: DataFrame) -> DataFrame:
    """Summarize seat usage and expected value per campaign and in total for a single allocation."""
    seat_usage = assignment.groupBy(F.col("allocated_campaign").alias("campaign")).agg(
        F.count("*").alias("seats_used"), F.sum("opps_expected").alias("opps_expected")
    )
    sums = (
        or_zero(F.sum(name)).alias(name)
        for name in ("seats", "seats_used", "opps_expected")
    )
    summary = seats.join(seat_usage, "campaign", "left").rollup("campaign").agg(*sums)
    total = F.when(F.col("campaign").isNull(), F.col("opps_expected"))
    return summary.select(
        F.coalesce("campaign", F.lit(TOTAL)).alias("campaign"),
        "seats",
        "seats_used",
        (F.col("seats") - F.col("seats_used")).alias("seats_free"),
        "opps_expected",
        # An unpartitioned window is safe here because there is only one row per campaign.
        F.max(total).over(Window.partitionBy()).alias("objective"),
    )


def compute_seat_marginal_values(
    expected_values: DataFrame,
    assignment: DataFrame,
    seats: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Compute each problem's optimal objective when one seat is added to or removed from a campaign.

    The solver is not rerun. The new optimum differs from the current one by a single path of
    reassignments that ends or starts at the campaign. It is therefore enough to build a small matrix
    of the best direct reassignment gains between nodes (the campaigns and the unallocated pool) and
    run Floyd-Warshall on it.
    """
    plans = seats.groupBy(*by).agg(
        F.collect_list(F.struct("campaign", "seats")).alias("plan")
    )
    problems = plans.join(
        _find_best_moves(expected_values, assignment, by), list(by), "left"
    )
    nodes = F.array_append("plan.campaign", NOT_ALLOCATED)
    unallocated_idx = F.size("plan")

    def get_headcount(node: Column) -> Column:
        return or_zero(F.try_element_at("moves", F.array(node, node))["heads"])

    def get_gains_from(origin: Column) -> Column:
        def get_gain_to(destination: Column) -> Column:
            best_gain = F.try_element_at("moves", F.array(origin, destination))["gain"]
            return F.when(origin == destination, 0.0).otherwise(best_gain)

        return F.transform(nodes, get_gain_to)

    direct_gains = F.transform(nodes, get_gains_from)
    campaigns = problems.select(
        *by,
        or_zero("objective").alias("objective"),
        F.aggregate(
            F.sequence(F.lit(0), unallocated_idx), direct_gains, _floyd_warshall_step
        ).alias("chains"),
        F.transform(
            "plan", lambda queue: queue.seats > get_headcount(queue.campaign)
        ).alias("has_room"),
        (get_headcount(F.lit(NOT_ALLOCATED)) > 0).alias("has_spare_analyst"),
        "plan",
    ).select("*", F.posexplode("plan").alias("here", "queue"))

    campaign_idx = F.col("here")
    # Added seat: the path must start at an unallocated analyst if there is one, otherwise anywhere.
    inbound = F.transform("chains", lambda row: row[campaign_idx])
    gain = F.when(F.col("has_spare_analyst"), inbound[unallocated_idx]).otherwise(
        F.array_max(inbound)
    )
    # Removed seat: the path ends at a free seat if there is one, otherwise in the unallocated pool.
    outbound = F.col("chains")[campaign_idx]
    free_seat_gain = F.array_max(F.zip_with("has_room", outbound, F.when))
    loss = F.when(
        F.col("queue.seats") > 0, F.coalesce(free_seat_gain, outbound[unallocated_idx])
    )
    return campaigns.select(
        *by,
        "queue.*",
        "objective",
        (F.col("objective") + gain).alias("objective_plus_one"),
        (F.col("objective") + loss).alias("objective_minus_one"),
    )


def _find_best_moves(
    expected_values: DataFrame, assignment: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each problem, map [origin, destination] to the best gain from reassigning one analyst."""
    unallocated = F.struct(
        F.lit(NOT_ALLOCATED).alias("campaign"), F.lit(0.0).alias("expected_value")
    )
    destinations = F.inline(
        F.array(F.struct("campaign", "expected_value"), unallocated)
    )
    entry = F.struct("move", F.struct("gain", "heads"))
    return (
        expected_values.join(assignment, [*by, "email"])
        .select(*assignment.columns, destinations)
        .groupBy(
            *by, "objective", F.array("allocated_campaign", "campaign").alias("move")
        )
        .agg(
            F.max(F.col("expected_value") - F.col("opps_expected")).alias("gain"),
            F.count("*").alias("heads"),
        )
        .groupBy(*by, "objective")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("moves"))
    )


def _floyd_warshall_step(gains: Column, via: Column) -> Column:
    """Apply one Floyd-Warshall step to a matrix of best gains, where null means no path."""

    def relax_row(row: Column) -> Column:
        return F.zip_with(
            row,
            gains[via],
            lambda current, via_gain: F.greatest(current, row[via] + via_gain),
        )

    return F.transform(gains, relax_row)
