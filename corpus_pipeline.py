"""Corpus pipeline that converts raw documents to token ids using the ``dialyield.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Null text is treated as empty and remains null, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.llm.decontamination import drop_contaminated
from dialyield.llm.jaccard import drop_near_duplicates
from dialyield.llm.personal_data import mask_personal_data
from dialyield.llm.pieces import encode_documents
from dialyield.llm.queries import piece_digests, read_table, training_labels
from dialyield.llm.toxicity import drop_toxic, fit_toxicity
from dialyield.sources.scratch import frees_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled subset of ``docs`` and drop documents predicted toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each cluster's lowest ``doc_id`` and null-id rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with numbers and names changed."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholder tags and recompute ``n_chars`` where it is populated."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn(
        "n_chars",
        F.when(F.col("n_chars").isNotNull(), F.coalesce(text_length, "n_chars")),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and id and text digests."""
    return encode_documents(docs, round_trip=True).select(
        "doc_id", *piece_digests(), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal),
    ("sentencepiece", tokenise),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing results as Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = frees_scratch(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)
