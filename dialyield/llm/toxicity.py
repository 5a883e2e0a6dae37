"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

Labelled texts are hash-partitioned into shards of bounded size. Each task trains sparse weights on
its shard, and Spark averages them by feature (parameter mixing; Mann et al., 2009). L1
regularisation keeps the model small enough to broadcast, so scoring the corpus needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.llm.ftrl import FeatureConfig, Ftrl, log_odds, sigmoid
from dialyield.llm.grouping import (
    broadcast_if_small,
    select_id_and_text,
    set_default_arrow_batch_size,
)
from dialyield.llm.text_arrays import (
    HashIndex,
    offsets_to_run_ids,
    sort_and_deduplicate_runs,
    split_text_batches,
)
from dialyield.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3  # texts scoring at or above this are classified as toxic

_INTERCEPT_KEY = -1  # sentinel feature key for the intercept


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings, including limits on input size and model size."""

    features: FeatureConfig = FeatureConfig()
    learner: Ftrl = Ftrl()
    max_examples: int = 50_000  # labelled documents to use, sampled by id hash
    shard_bytes: int = 10 << 20  # bytes of text per training task
    max_weights: int = 1 << 20  # if more remain after L1, keep the largest by magnitude


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per sorted feature hash in ``keys``."""

    features: FeatureConfig
    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Nulls score as empty (intercept only)."""
        set_default_arrow_batch_size(spark)
        broadcast_weights = spark.sparkContext.broadcast((self.keys, self.weights))
        features = self.features
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            keys, weights = broadcast_weights.value
            index, logits = HashIndex(keys), [np.zeros(0)]
            for batch in split_text_batches([pa.record_batch({"text": texts})]):
                hashes, offsets = features.of(batch["text"])
                matched_idx, weight_idx = index.find(hashes)
                weight_idx, offsets = sort_and_deduplicate_runs(
                    weight_idx, np.searchsorted(matched_idx, offsets)
                )
                logits.append(
                    np.bincount(
                        offsets_to_run_ids(offsets), weights[weight_idx], len(batch)
                    )
                )
            return pa.array(sigmoid(intercept + np.concatenate(logits)))

        return toxicity(text.cast("string"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Features come from the text only. Other label values and null ids are ignored. Identical texts
    are deduplicated into one example with their mean label. With no examples, every text scores 0.1.
    """
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    doc_labels_df = doc_labels_df.join(texts_df, "doc_id", "left_semi")
    sampled_labels_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    with scratch_scope(docs.sparkSession):
        labelled_df = texts_df.join(
            broadcast_if_small(materialize(sampled_labels_df, "labels")), "doc_id"
        )
        examples_df = labelled_df.groupBy("text").agg(F.avg("toxic").alias("toxic"))
        examples_df = materialize(
            examples_df.withColumn("bytes", F.octet_length("text") + 1), "examples"
        )
        n_shards = math.ceil(
            (examples_df.agg(F.sum("bytes")).first()[0] or 0) / config.shard_bytes
        )
        shard_weights_df = _train_by_shard(examples_df, max(n_shards, 1), config)
        # Sum as decimals so the result does not depend on aggregation order.
        mean_weight = (F.sum(F.col("weight").cast("decimal(24,12)")) / n_shards).cast(
            "double"
        )
        mean_weights_df = shard_weights_df.groupBy("key").agg(
            mean_weight.alias("weight")
        )
        ranked_weights_df = mean_weights_df.orderBy(
            F.col("key") != _INTERCEPT_KEY, -F.abs("weight"), "key"
        )
        weights_table = (
            ranked_weights_df.limit(config.max_weights + 1).toArrow().sort_by("key")
        )
    keys = weights_table["key"].to_numpy()
    weights = weights_table["weight"].to_numpy()
    intercept = weights[0] if n_shards else log_odds(0, 0)
    return ToxicityModel(
        config.features, keys[1:].astype(np.uint32), weights[1:], float(intercept)
    )


def _train_by_shard(
    examples_df: DataFrame, n_shards: int, config: TrainingConfig
) -> DataFrame:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := list(split_text_batches(batches)):
            keys, weights, intercept = config.learner.fit(
                (*config.features.of(chunk["text"]), chunk["toxic"].to_numpy())
                for chunk in chunks
            )
            yield pa.record_batch(
                {
                    "key": np.append(keys.astype(np.int64), _INTERCEPT_KEY),
                    "weight": np.append(weights.astype(np.float64), intercept),
                }
            )

    text_hash = F.xxhash64("text")
    sharded_df = examples_df.repartitionById(
        n_shards, F.pmod(text_hash, F.lit(n_shards)).cast("int")
    )
    sorted_df = sharded_df.sortWithinPartitions(text_hash).select("text", "toxic")
    return sorted_df.mapInArrow(train_partition, "key long, weight double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) per row, even for null or duplicate ids."""
    scored_df = select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) < threshold)
