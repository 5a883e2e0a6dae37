"""Run the corpus operators with default parameters on a folder of Parquet tables.

Results contain counts and SHA-256 digests instead of large id lists, so that two runs or two
implementations can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.llm import (
    credentials,
    decontamination,
    embeddings,
    jaccard,
    personal_data,
    pieces,
    repeats,
    toxicity,
    training_order,
)
from dialyield.llm.pii_patterns import PATTERN_KINDS
from dialyield.sources import files
from dialyield.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of pattern matches, plus all PII spans, for each document."""
    spans_df = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return spans_df.select(
        "doc_id",
        *_span_summary(PATTERN_KINDS, F.filter("spans", lambda s: s.by_pattern)),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that share a passage of at least 50 words, with the spans to remove."""
    return repeats.find_repeats(read_table(spark, folder, "documents")).drop(
        "text_version"
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of strong secrets, plus all spans and linked parts."""
    spans_df = credentials.scan_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in credentials.RULES if not rule.weak]
    return spans_df.select(
        "doc_id",
        *_span_summary(kinds, F.filter("spans", lambda span: ~span.weak)),
        _size(F.filter("spans", lambda span: span.linked)).alias("n_linked"),
    )


def training_shards(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as token shards in training order, and return a row per sequence.

    ``output_path`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, folder, "documents")
    return training_order.write_training_order(
        docs, output_path or new_scratch_path(spark, "training-shards")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    encoded_df = pieces.encode_documents(
        read_table(spark, folder, "documents"), round_trip=True
    )
    return encoded_df.select("doc_id", *piece_digests())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with substituted values."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).drop("text_version")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label edges (cosine similarity >= 0.98) and connected component."""
    return embeddings.embedding_components(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` rows' labels."""
    docs = read_table(spark, folder, "documents")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, folder))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a 0.8 Jaccard threshold on 5-word shingles."""
    return jaccard.jaccard_components(read_table(spark, folder, "documents"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels, excluding the 25% held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def piece_digests() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for round-tripped documents."""
    return [
        _size("ids").alias("n_tokens"),
        _list_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _list_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def _span_summary(kinds: list[str], base_spans: Column) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, and all ``spans`` as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return _size(F.filter(base_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    ]
