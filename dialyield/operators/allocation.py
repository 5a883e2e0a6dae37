"""Assign analysts to campaigns to maximise total expected value.

Each analyst takes at most one seat, no campaign exceeds its seats, and as many analysts as possible
are assigned, even at a loss. This is a transportation problem with many analysts and few campaigns.

Offers are validated and materialized first, and every value gets a tiny perturbation derived from
the analyst's email. The perturbed problem has a unique optimum, so all three strategies agree.

When there are few seats, Spark prunes the analysts to a shortlist guaranteed to contain an optimum.
Otherwise each problem within the size limit is solved in a single task.

Larger problems are solved by searching for seat prices. At the optimal prices, assigning every
analyst to the campaign with the highest value net of price fills all seats exactly. Each pass makes
that assignment, then updates the prices from a stratified sample that includes all the analysts
closest to switching and gets sparser as the margin grows. The search converges when the update
can't affect any unsampled analyst, which proves the result optimal. The number of passes is
logarithmic in the number of analysts.
"""

import json
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.numeric import is_finite, or_zero, deterministic_uniform
from dialyield.operators.seating import rebalance
from dialyield.operators.skew import skew_join, top_n_per_group
from dialyield.sources.scratch import materialize
from dialyield.validation import require_columns

NOT_ALLOCATED = "Not_Allocated"

_BID_ARRAYS = ("places", "values", "nudged", "seats")
_MAX_PASSES = 60
# Maximum relative perturbation of a value. This bounds the loss in the objective.
_TIE_BREAK = 1e-9


def allocate(
    offers: DataFrame,
    by: Sequence[str] = (),
    task_limit: int = 10_000,
    band_sample: int = 256,
) -> DataFrame:
    """Solve one allocation problem for each ``by`` group.

    ``offers`` has a row for every ``email`` and ``campaign`` of a problem, with the campaign's
    ``seats`` and the analyst's ``expected_value`` for it. The result has one row per problem and
    analyst: ``allocated_campaign``, ``opps_expected`` and the problem's ``objective``. Ties between
    optima are broken deterministically, regardless of ``task_limit`` and ``band_sample``.

    At most ``task_limit`` analysts are collected to be solved directly; with 0, every problem uses
    the price search. The search samples ``band_sample`` analysts for each doubling of the margin
    between their best option and an alternative.
    """
    require_columns(
        offers, [*by, "email", "campaign", "seats", "expected_value"], "The offers"
    )
    # Encode any number of grouping columns, nullable or not, as a single non-null key.
    offers = offers.withColumn("problem", F.to_json(F.struct(*by)) if by else F.lit(""))
    bids = materialize(_build_bids(offers, by), "bids")
    problems = materialize(_summarise_problems(bids), "problems")
    size_aggs = [
        F.max("analysts"),
        F.sum("analysts"),
        F.max("seats"),
        F.sum("campaigns"),
    ]
    max_analysts, total_analysts, max_seats, total_campaigns, is_ragged = problems.agg(
        *map(or_zero, size_aggs), F.some("is_ragged")
    ).first()
    if is_ragged:
        raise ValueError(
            "Every analyst needs an email, and an offer from each campaign"
        )
    bids = _with_ties_broken(bids.drop("menu"), problems)
    if 0 < max_seats * total_campaigns < min(total_analysts, task_limit):
        return _solve_by_shortlist(bids, by, max_seats).drop("problem")
    if max_analysts <= task_limit:
        return _solve_in_tasks(bids, by).drop("problem")

    is_large = F.col("analysts") > task_limit
    assignments = _solve_by_prices(bids, problems.where(is_large), by, band_sample)
    if task_limit:
        small_problems = problems.where(~is_large).select("problem")
        small_bids = skew_join(
            bids, small_problems, ["problem"], "left_semi", spread_by=["email"]
        )
        assignments = assignments.unionByName(_solve_in_tasks(small_bids, by))
    return assignments.drop("problem")


def _summarise_problems(bids: DataFrame) -> DataFrame:
    max_abs_value = F.array_max(F.transform("values", F.abs))
    return bids.groupBy("problem").agg(
        F.count("*").alias("analysts"),
        F.max(
            F.aggregate("seats", F.lit(0).cast("long"), lambda acc, x: acc + x)
        ).alias("seats"),
        F.max(F.size("seats")).alias("campaigns"),
        F.pow(2.0, or_zero(F.floor(F.avg(F.floor(F.log2(max_abs_value)))))).alias(
            "typical_value"
        ),
        (F.some(F.isnull("email")) | (F.min("menu") < F.max("menu"))).alias(
            "is_ragged"
        ),
    )


def _with_ties_broken(bids: DataFrame, problems: DataFrame) -> DataFrame:
    def perturb(value: Column, place: Column) -> Column:
        magnitude = F.abs(value) + F.col("typical_value")
        return value + _TIE_BREAK * magnitude * deterministic_uniform("email", place)

    scales = problems.select("problem", "typical_value")
    joined_df = skew_join(bids, scales, ["problem"], "inner", spread_by=["email"])
    return joined_df.withColumn("nudged", F.transform("values", perturb)).drop(
        "typical_value"
    )


def _build_bids(offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per analyst, with parallel arrays over the campaigns that have seats.

    The last option of every problem is to stay unassigned, with value 0. ``menu`` is a hash of the
    offered campaigns and seats, which must be the same for all analysts of a problem.
    """
    seats = F.col("seats").cast("long")
    value = F.col("expected_value").cast("double")
    option = (
        F.when(
            seats < 0, F.raise_error(F.concat(F.lit("Negative seats in "), "campaign"))
        )
        .when(
            (seats > 0) & ~is_finite(value),
            F.raise_error("An expected value is not finite"),
        )
        .when(
            seats > 0, F.struct("campaign", seats.alias("seats"), value.alias("value"))
        )
    )
    analyst_keys = ["problem", *by, "email"]
    grouped_df = offers.groupBy(*analyst_keys).agg(
        F.sort_array(F.collect_list(option)).alias("options"),
        F.bit_xor(F.xxhash64("campaign", seats)).alias("menu"),
    )
    has_duplicates = F.size(F.array_distinct("options.campaign")) < F.size("options")
    duplicate_check = F.when(
        has_duplicates, F.raise_error(F.concat("email", F.lit(" is listed twice")))
    )
    return grouped_df.withColumn(
        "options", duplicate_check.otherwise(F.col("options"))
    ).select(
        *analyst_keys,
        F.array_append("options.campaign", NOT_ALLOCATED).alias("places"),
        F.array_append("options.value", 0.0).alias("values"),
        F.col("options.seats").alias("seats"),
        "menu",
    )


def _fill_seats(
    values: np.ndarray, weights: Sequence[int], seats: Sequence[int], prices: np.ndarray
) -> tuple[list[dict[int, int]], np.ndarray]:
    """Assign weighted rows starting from ``prices``; return rows per option and price increases.

    Surplus analysts go to the last option. Surplus seats are filled by a zero-value dummy row.
    """
    surplus_seats = sum(seats) - sum(weights)
    net_values = np.vstack([values, np.zeros(len(prices))]) - prices
    assignments, price_deltas = rebalance(
        net_values.tolist(),
        [*weights, max(surplus_seats, 0)],
        net_values.argmax(axis=1).tolist(),
        [*seats, max(-surplus_seats, 0)],
    )
    for rows in assignments:
        rows.pop(len(weights), None)
    return assignments, np.array(price_deltas)


def _solve(bids: pa.Table) -> pa.Table:
    """Solve one problem exactly. Bids are sorted to make floating-point rounding reproducible."""
    bids = bids.sort_by("email")
    places = bids["places"][0].as_py()
    seats = bids["seats"][0].as_py()
    values, perturbed = (
        np.array(bids[name].to_pylist()) for name in ("values", "nudged")
    )
    assignments, _ = _fill_seats(
        perturbed, [1] * len(values), seats, np.zeros(len(places))
    )
    assigned_places = np.zeros(len(values), int)
    for place, rows in enumerate(assignments):
        assigned_places[list(rows)] = place
    assigned_values = values[np.arange(len(values)), assigned_places]
    return pa.table(
        {
            **{
                name: bids[name]
                for name in bids.column_names
                if name not in _BID_ARRAYS
            },
            "allocated_campaign": pa.array(
                [places[place] for place in assigned_places], pa.string()
            ),
            "opps_expected": assigned_values,
            "objective": np.full(len(assigned_values), assigned_values.sum()),
        }
    )


def _solve_in_tasks(bids: DataFrame, by: Sequence[str]) -> DataFrame:
    template = _select_allocation(bids, by, F.lit(0)).withColumn(
        "objective", F.col("opps_expected")
    )
    return bids.groupBy("problem").applyInArrow(_solve, template.schema.toNullable())


def _select_allocation(bids: DataFrame, by: Sequence[str], place: Column) -> DataFrame:
    return bids.select(
        "problem",
        *by,
        "email",
        F.get("places", place).alias("allocated_campaign"),
        F.get("values", place).alias("opps_expected"),
    )


def _solve_by_shortlist(
    bids: DataFrame, by: Sequence[str], total_seats: int
) -> DataFrame:
    """Solve problems with few seats among the ``total_seats`` best analysts of each campaign.

    That is exact: anyone else who held a seat could hand it to an unseated one of those at no loss.
    The shortlists follow the seats, not the workforce, and the caller has checked their size.
    """
    join_keys = ["problem", "email"]
    values = bids.select(
        *join_keys, "seats", F.posexplode("nudged").alias("place", "value")
    )
    values = values.where(F.col("place") < F.size("seats")).drop("seats")
    order_by = [F.desc("value"), F.asc("email")]
    top_df = top_n_per_group(
        values, ["problem", "place"], order_by, total_seats, "rank"
    )
    shortlist = (
        bids.drop(*by)
        .join(F.broadcast(top_df.select(*join_keys)), join_keys, "left_semi")
        .toArrow()
    )
    solutions = [
        _solve(shortlist.filter(pc.field("problem") == key))
        for key in shortlist["problem"].unique()
    ]
    spark = bids.sparkSession
    assignments = spark.createDataFrame(
        pa.concat_tables(solutions).drop_columns("objective")
    )
    objectives = {
        table["problem"][0].as_py(): table["objective"][0].as_py()
        for table in solutions
    }
    objective = F.from_json(F.lit(json.dumps(objectives)), "map<string, double>")[
        F.col("problem")
    ]
    return bids.join(F.broadcast(assignments), join_keys, "left").select(
        "problem",
        *by,
        "email",
        F.coalesce("allocated_campaign", F.lit(NOT_ALLOCATED)).alias(
            "allocated_campaign"
        ),
        or_zero("opps_expected").alias("opps_expected"),
        or_zero(objective).alias("objective"),
    )


def _solve_by_prices(
    bids: DataFrame, problems: DataFrame, by: Sequence[str], band_sample: int
) -> DataFrame:
    """Search for the seat prices of all ``problems`` in parallel, then assign their analysts."""
    zero_prices = F.array_repeat(F.lit(0.0), F.col("campaigns") + 1)
    unsolved = problems.select("problem", zero_prices.alias("prices"))
    solved = []
    for _ in range(_MAX_PASSES):
        updates = materialize(
            _update_prices(_with_best_place(bids, unsolved), band_sample), "prices"
        )
        solved.append(updates.where("is_optimal"))
        unsolved = updates.where(~F.col("is_optimal")).select(*unsolved.columns)
        if unsolved.isEmpty():
            break
    else:
        raise RuntimeError(f"Seat prices did not settle in {_MAX_PASSES} passes")

    solved = reduce(DataFrame.union, solved)
    moves = solved.select("problem", F.inline("moves"))
    priced_bids = _with_best_place(bids, solved.select(*unsolved.columns))
    joined_df = priced_bids.join(moves, ["problem", "email"], "left")
    assignments = materialize(
        _select_allocation(joined_df, by, F.coalesce("moved_to", "home")), "seated"
    )
    objectives = assignments.groupBy("problem").agg(
        F.sum("opps_expected").alias("objective")
    )
    return skew_join(assignments, materialize(objectives, "objectives"), ["problem"])


def _with_best_place(bids: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``net`` (perturbed values minus prices) and ``home`` (the index of the best option)."""
    return (
        skew_join(bids, prices, ["problem"], "inner", spread_by=["email"])
        .withColumn(
            "net", F.zip_with("nudged", "prices", lambda value, price: value - price)
        )
        .withColumn(
            "home", (F.array_position("net", F.array_max("net")) - 1).cast("int")
        )
    )


def _update_prices(priced_bids: DataFrame, band_sample: int) -> DataFrame:
    """Run one pass: take a stratified sample of analysts and update the prices from it.

    A band groups analysts with the same best option whose margins over an alternative are within a
    factor of two. Each band is downsampled to about ``band_sample`` analysts, keeping at least one.
    """
    margin = F.get("net", "home") - F.col("there")
    margins = priced_bids.select(
        "*", F.posexplode("net").alias("other", "there")
    ).withColumns(
        {
            "margin": margin,
            "band": F.coalesce(F.floor(F.log2(margin)), F.lit(-(2**31))),
            "lot": deterministic_uniform("email"),
        }
    )
    band_keys = ["problem", "home", "other", "band"]
    bands = margins.groupBy(*band_keys).agg(
        F.count("*").alias("band_size"),
        F.min("margin").alias("least_margin"),
        F.min("lot").alias("least_lot"),
    )
    sample = (
        skew_join(
            margins,
            materialize(bands, "bands"),
            band_keys,
            "inner",
            spread_by=["email"],
        )
        .withColumn(
            "stands_for", F.greatest(F.col("band_size") / band_sample, F.lit(1.0))
        )
        .where(
            (F.col("lot") * F.col("stands_for") < 1)
            | (F.col("lot") == F.col("least_lot"))
        )
        .select(
            "problem",
            "prices",
            "seats",
            "email",
            "nudged",
            "home",
            "other",
            "band_size",
            "least_margin",
            "stands_for",
        )
    )
    return sample.groupBy("problem").applyInPandas(
        _update_prices_on_sample,
        "problem string, prices array<double>, is_optimal boolean, "
        "moves array<struct<email: string, moved_to: int>>",
    )


def _update_prices_on_sample(sample: pd.DataFrame) -> pd.DataFrame:
    """Return the reassignments that reach the optimum at the current prices, or updated prices."""
    first_row = sample.iloc[0]
    # For an analyst sampled in several bands, the highest inclusion probability applies.
    analysts = sample.sort_values(["email", "stands_for"]).drop_duplicates("email")
    best_places = analysts["home"].to_numpy()
    weights = _sample_weights(analysts, sample[sample["home"] == sample["other"]])
    assignments, price_deltas = _fill_seats(
        np.stack(analysts["nudged"]),
        weights.tolist(),
        first_row["seats"].tolist(),
        first_row["prices"],
    )
    moves = [
        (row, dest)
        for dest, rows in enumerate(assignments)
        for row in rows
        if dest != best_places[row]
    ]
    downsampled = sample[sample["stands_for"] > 1]
    margin_loss = price_deltas[downsampled["home"]] - price_deltas[downsampled["other"]]
    is_optimal = all(weights[row] == 1 for row, _ in moves) and all(
        margin_loss <= downsampled["least_margin"]
    )
    emails = analysts["email"].to_numpy()
    return pd.DataFrame(
        [
            {
                "problem": first_row["problem"],
                "prices": (
                    first_row["prices"]
                    if is_optimal
                    else first_row["prices"] + price_deltas - np.median(price_deltas)
                ),
                "is_optimal": is_optimal,
                "moves": [
                    {"email": emails[row], "moved_to": dest}
                    for row, dest in moves
                    if is_optimal
                ],
            }
        ]
    )


def _sample_weights(
    analysts: pd.DataFrame, best_place_bands: pd.DataFrame
) -> np.ndarray:
    """Return integer sample weights that sum to the number of analysts preferring each option."""
    weights = np.ones(len(analysts), int)
    for place, population in (
        best_place_bands.groupby("home")["band_size"].first().items()
    ):
        mask = (analysts["home"] == place).to_numpy()
        # The epsilon distributes the unsampled count even if every inclusion probability is 1.
        cum_shares = np.cumsum(analysts["stands_for"].to_numpy()[mask] - 1 + 1e-9)
        unsampled = np.rint(
            cum_shares / cum_shares[-1] * (population - mask.sum())
        ).astype(int)
        weights[mask] += np.diff(unsampled, prepend=0)
    return weights
