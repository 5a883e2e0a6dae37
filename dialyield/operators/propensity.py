"""Logistic regression models for binary outcomes with categorical features."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, StopWordsRemover
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.calls import normalised_route
from dialyield.functions.local_time import MICROS, micros_between
from dialyield.functions.numeric import flag
from dialyield.operators.dimensions import LEAD_ATTRIBUTES
from dialyield.sources.inputs import literal_table
from dialyield.sources.scratch import materialize

# Features available before a dial is placed.
DIAL_FEATURES = (
    "id_campaign",
    "planning_cluster",
    "route_norm",
    "weekday",
    "call_hour",
    "depth_band",
    "wait_band",
    *LEAD_ATTRIBUTES,
)

# The most frequent feature values are one-hot encoded. Every other value is hashed into two sets
# of columns, and its effect is the sum of both coefficients. This bounds the model size regardless
# of feature cardinality.
_MAX_INDEXED_FEATURES = _HASHED_COLUMNS = 1024
_MIN_PROBABILITY = 1e-6
_CELLS_PER_TASK = 100_000


def with_dial_features(facts: DataFrame) -> DataFrame:
    """Add the derived ``DIAL_FEATURES`` to numbered facts that have context and ``previous``."""
    wait_minutes = micros_between("previous.ts_started", "ts_started") / (60 * MICROS)
    return facts.withColumns(
        {
            "route_norm": normalised_route(),
            "weekday": F.weekday("call_date"),
            "depth_band": F.least(F.round(F.log2("n_tentativa") * 2), F.lit(12)).cast(
                "int"
            ),
            "wait_band": F.floor(F.log2(wait_minutes + 1) / 2),
        }
    )


def build_conversion_examples(
    context: DataFrame, attempts: DataFrame, opportunities: DataFrame, horizon_days: int
) -> DataFrame:
    """Build one example per dialled lead with its context, first call date and label.

    ``converted`` flags an opportunity within ``horizon_days`` of the first call.
    """
    first_calls = attempts.groupBy("id_lead").agg(
        F.min("call_date").alias("first_call_date")
    )
    # The date range bounds the size of each lead's collected set.
    opp_dates = opportunities.groupBy("id_lead").agg(
        F.collect_set("first_opp_date").alias("dates")
    )
    first_call = F.col("first_call_date")
    in_horizon = F.exists(
        "dates",
        lambda opp_date: F.datediff(opp_date, first_call).between(0, horizon_days),
    )
    leads = context.join(first_calls, "id_lead").join(opp_dates, "id_lead", "left")
    return leads.select(
        "id_lead", first_call, flag(in_horizon).alias("converted"), *LEAD_ATTRIBUTES
    )


def fit(
    examples: DataFrame, features: Sequence[str], label: str, ridge: float
) -> PipelineModel:
    """Fit a ridge logistic regression of ``label`` with one additive effect per feature value.

    The L2 penalty is about ``ridge`` times half the sum of squared effects. It is added to the
    total log loss, so it shrinks the effects of rare values and matters less as the data grows.
    Examples with identical features are first aggregated into weighted cells. Newton's method
    converges to the unique optimum in a few iterations, so results are reproducible.
    """
    cells = examples.groupBy(*features).agg(
        F.count("*").alias("trials"), F.avg(label).alias("rate")
    )
    # A pseudocount of 0.5 per class keeps the fit defined when one or both classes are missing.
    schema = "traits array<string>, trials long, rate double"
    pseudocount = literal_table(examples.sparkSession, [([], 1, 0.5)], schema)
    cells = materialize(
        cells.select(_build_feature_tokens(features), "trials", "rate").union(
            pseudocount
        ),
        "examples",
    )

    cell_count, trials, successes = cells.agg(
        F.count("*"), F.sum("trials"), F.sum(F.col("trials") * F.col("rate"))
    ).first()
    encoder = _fit_encoder(cells)
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="rate",
        weightCol="trials",
        # Spark scales the penalty by the summed variance of the outcomes.
        regParam=ridge / (successes * (1 - successes / trials)),
        tol=1e-7,
        maxIter=100,
    )
    partitioned_cells = _repartition_by_count(cells, cell_count)
    encoded = (
        encoder.transform(partitioned_cells)
        .select("features", "trials", "rate")
        .persist()
    )
    try:
        return PipelineModel([*encoder.stages, regression.fit(encoded)])
    finally:
        encoded.unpersist()


def _repartition_by_count(cells: DataFrame, cell_count: int) -> DataFrame:
    """Repartition so that the number of cells per task stays bounded as ``cell_count`` grows.

    Scans are partitioned by file size, but a cell is about 25 times larger once encoded.
    """
    if cell_count <= _CELLS_PER_TASK:
        return cells
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(
        max(parallelism, math.ceil(cell_count / _CELLS_PER_TASK)), "traits"
    )


def _fit_encoder(cells: DataFrame) -> PipelineModel:
    """Fit an encoder from ``traits`` to sparse ``features``, using only terms seen in training."""

    def get_top_terms(df: DataFrame, column: str, limit: int) -> list[str]:
        counts = df.withColumn("term", F.explode(column)).groupBy("term").sum("trials")
        return [
            row["term"]
            for row in counts.orderBy(F.desc("sum(trials)"), "term").take(limit)
        ]

    indexed_terms = get_top_terms(cells, "traits", _MAX_INDEXED_FEATURES)
    hash_exprs = ", ".join(
        f"transform(rare, t -> '#{seed}:' || pmod(xxhash64({seed}, t), {_HASHED_COLUMNS}))"
        for seed in (1, 2)
    )
    statement = f"SELECT *, concat(array_except(traits, rare), {hash_exprs}) AS terms FROM __THIS__"
    hasher = PipelineModel(
        [
            StopWordsRemover(
                inputCol="traits",
                outputCol="rare",
                stopWords=indexed_terms,
                caseSensitive=True,
            ),
            SQLTransformer(statement=statement),
        ]
    )
    vocabulary = get_top_terms(
        hasher.transform(cells), "terms", _MAX_INDEXED_FEATURES + 2 * _HASHED_COLUMNS
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "terms", "features"
    )
    return PipelineModel([*hasher.stages, vectorizer])


def score(
    model: PipelineModel, rows: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    """Replace ``features`` with a predicted probability column ``name``, clipped to within (0, 1)."""
    passthrough_columns = [column for column in rows.columns if column not in features]
    scored = model.transform(
        rows.select(*passthrough_columns, _build_feature_tokens(features))
    )
    capped_prediction = F.least("prediction", F.lit(1 - _MIN_PROBABILITY))
    return scored.select(
        *passthrough_columns,
        F.greatest(capped_prediction, F.lit(_MIN_PROBABILITY)).alias(name),
    )


def _build_feature_tokens(features: Sequence[str]) -> Column:
    """Build an array of tokens such as ``call_hour=9``; a null value yields only the feature name."""
    tokens = (
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in features
    )
    return F.array(*tokens).alias("traits")
