"""Analyst conversion skill, adjusted for the mix of segments each analyst worked.

Ridge regression models whether a connect converts as the overall mean plus an analyst effect plus
a funnel segment effect. The penalty shrinks low-volume estimates towards the mean. Given the
segment effects, each analyst effect has a closed form. Substituting it leaves a linear system in
the segment effects alone, whose terms are sums over the analysts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero, percent
from dialyield.operators.skew import skew_join
from dialyield.operators.tiers import FUNNEL_SEGMENT
from dialyield.sources.inputs import literal_table
from dialyield.sources.scratch import materialize

# The solver has converged once the squared residual falls to this fraction of its initial value.
_TOLERANCE = 1e-20
_MAX_ROUNDS = 500


def estimate_mix_adjusted_skill(
    connects: DataFrame, ridge: float, direct_limit: int = 512
) -> DataFrame:
    """Return each analyst's connect count and raw and mix-adjusted conversion percentages.

    With up to ``direct_limit`` segments, the linear system is aggregated in one pass and solved
    directly. Larger systems use a distributed iterative solver.
    """
    counts = (
        connects.dropna(subset=["email_norm", FUNNEL_SEGMENT])
        .groupBy(
            F.col("email_norm").alias("email"), F.col(FUNNEL_SEGMENT).alias("segment")
        )
        .agg(F.count("*").alias("connects"), F.sum("is_opp").alias("opps"))
    )
    counts = materialize(counts, "analyst-segments")
    (mean_rate,) = counts.agg(or_zero(F.sum("opps") / F.sum("connects"))).first()
    counts = counts.withColumn("surplus", F.col("opps") - mean_rate * F.col("connects"))
    segments = counts.groupBy("segment").agg(
        (F.sum("connects") + ridge).alias("diagonal"), F.sum("surplus").alias("surplus")
    )
    segment_rows = segments.limit(direct_limit + 1).collect()
    if len(segment_rows) <= direct_limit:
        segment_effects = _solve_directly(counts, sorted(segment_rows), ridge)
    else:
        segment_effects = _solve_by_conjugate_gradient(counts, ridge)

    residual = F.sum(F.col("surplus") - F.col("connects") * F.col("effect"))
    return (
        skew_join(counts, segment_effects, ["segment"])
        .groupBy("email")
        .agg(
            F.sum("connects").alias("connects"),
            percent(F.sum("opps"), F.sum("connects")).alias("raw_c2o_pct"),
            (100 * (mean_rate + residual / (F.sum("connects") + ridge))).alias(
                "adjusted_c2o_pct"
            ),
        )
    )


def _solve_directly(counts: DataFrame, segments: list[Row], ridge: float) -> DataFrame:
    spark = counts.sparkSession
    num_segments = len(segments)
    segment_names = [row["segment"] for row in segments]
    segment_index = literal_table(
        spark, enumerate(segment_names), "slot int, segment string"
    )
    analysts = (
        counts.join(F.broadcast(segment_index), "segment")
        .groupBy("email")
        .agg(
            F.collect_list(F.struct("slot", "connects")).alias("mix"),
            F.sum("surplus").alias("surplus"),
        )
    )

    def sum_analyst_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_segments, num_segments + 1))
        for batch in batches:
            segment_ids, connects = batch["mix"].flatten().flatten()
            connect_matrix = np.zeros((len(batch), num_segments))
            connect_matrix[batch["mix"].value_parent_indices(), segment_ids] = connects
            weights = connect_matrix / (
                connect_matrix.sum(axis=1, keepdims=True) + ridge
            )
            sums += weights.T @ np.column_stack([connect_matrix, batch["surplus"]])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"term": nonzero_indices, "amount": sums.flat[nonzero_indices]}
        )

    analyst_terms = analysts.mapInArrow(sum_analyst_terms, "term long, amount double")
    diagonal, rhs = (
        [float(row[name]) for row in segments] for name in ("diagonal", "surplus")
    )
    augmented_matrix = np.column_stack([np.diag(diagonal), rhs])
    for flat_index, amount in analyst_terms.groupBy("term").sum("amount").collect():
        augmented_matrix.flat[flat_index] -= amount
    effects = np.linalg.solve(
        augmented_matrix[:, :-1], augmented_matrix[:, -1]
    ).tolist()
    return literal_table(
        spark, zip(segment_names, effects, strict=True), "segment string, effect double"
    )


def _solve_by_conjugate_gradient(counts: DataFrame, ridge: float) -> DataFrame:
    """Run preconditioned conjugate gradient, storing vectors as columns of a per-segment table."""
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("diagonal")

    def collect_sum(df: DataFrame, expr: Column) -> float:
        return df.agg(F.sum(expr)).first()[0]

    state = _compute_segment_residuals(
        counts, F.col("surplus"), ridge
    ).withColumnRenamed("left", "residual")
    state = materialize(state, "segments").withColumns(
        {"effect": F.lit(0.0), "direction": preconditioned}
    )
    initial_error = error = collect_sum(state, residual * preconditioned)
    for _ in range(_MAX_ROUNDS):
        if error <= initial_error * _TOLERANCE:
            return state.select("segment", "effect")
        joined = skew_join(counts, state.select("segment", direction), ["segment"])
        segment_residuals = _compute_segment_residuals(
            joined, F.col("connects") * direction, ridge
        ).drop("diagonal")
        state = materialize(state.join(segment_residuals, "segment"), "segments")
        matvec = F.col("left") + ridge * direction
        step_size = error / collect_sum(state, direction * matvec)
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_error = error
        error = collect_sum(state, residual * preconditioned)
        state = state.withColumn(
            "direction", preconditioned + error / previous_error * direction
        ).drop("left")
    raise RuntimeError(f"The segment effects did not settle in {_MAX_ROUNDS} rounds")


def _compute_segment_residuals(
    counts: DataFrame, amount: Column, ridge: float
) -> DataFrame:
    """Compute each segment's residual (``left``) of ``amount`` after removing analyst effects."""
    connects = F.col("connects")
    analyst_effects = counts.groupBy("email").agg(
        (F.sum(amount) / (F.sum(connects) + ridge)).alias("own")
    )
    return (
        skew_join(counts, analyst_effects, ["email"])
        .groupBy("segment")
        .agg(
            F.sum(amount - connects * F.col("own")).alias("left"),
            (F.sum(connects) + ridge).alias("diagonal"),
        )
    )
