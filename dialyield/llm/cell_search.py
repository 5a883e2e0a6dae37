"""Candidate generation for near-duplicate vectors using multi-probe locality-sensitive hashing.

A vector's ``home`` bucket is its cell in the first hash table. Vectors that share a home bucket are
searched as a group, so a large near-duplicate cluster adds a few rows per cell, not one per vector.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.llm.lattice import CellHasher, Lattice, normalise_vectors
from dialyield.llm.text_arrays import combine_hashes
from dialyield.sources.scratch import materialize

_HASH_BATCH_SIZE = 1024
_TABLES_PER_PASS = 4


def with_home_bucket(
    vectors: DataFrame, lattice: Lattice, min_cosine: float
) -> DataFrame:
    """Add a ``home`` bucket per ``vector``. Rows with different ``scope`` hashes never match."""

    def add_home_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hasher in _split_by_dimension(batches, lattice, min_cosine):
            cells = hasher.first_cell(normalise_vectors(batch["vector"]))
            yield batch.append_column(
                "home", pa.array(cells + batch["scope"].to_numpy())
            )

    schema = vectors.withColumn("home", F.lit(None).cast("long")).schema
    return vectors.mapInArrow(add_home_bucket, schema)


def find_candidate_bucket_pairs(
    df: DataFrame, lattice: Lattice, min_cosine: float
) -> DataFrame:
    """Return bucket pairs ``home < other`` where one occupies or probes a cell the other occupies.

    The keys for all hash tables would be larger than the vectors, so the materialized ``df`` is
    scanned in multiple passes. This limits shuffle files to the keys of a few tables at a time.
    """
    probes_by_pass = (
        _probe_cells(df, lattice, min_cosine, slice(start, start + _TABLES_PER_PASS))
        for start in range(0, lattice.tables, _TABLES_PER_PASS)
    )
    pair_dfs = [
        materialize(_self_join_on_cell(probes), "meetings") for probes in probes_by_pass
    ]
    return reduce(DataFrame.unionByName, pair_dfs).distinct()


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch], lattice: Lattice, min_cosine: float
) -> Iterator[tuple[pa.RecordBatch, CellHasher]]:
    hashers: dict[int, CellHasher] = {}
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            if dim not in hashers:
                hashers[dim] = CellHasher(lattice, dim, min_cosine)
            dim_batch = batch.filter(dims == dim)
            for offset in range(0, len(dim_batch), _HASH_BATCH_SIZE):
                yield dim_batch.slice(offset, _HASH_BATCH_SIZE), hashers[dim]


def _probe_cells(
    df: DataFrame, lattice: Lattice, min_cosine: float, tables: slice
) -> DataFrame:
    """Return the cells each home bucket occupies or probes, deduplicated within each batch."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hasher in _split_by_dimension(batches, lattice, min_cosine):
            occupied, probed = hasher.cells(normalise_vectors(batch["vector"]), tables)
            cells = np.hstack([occupied, probed]) + batch["scope"].to_numpy()[:, None]
            probes = {
                "cell": cells.ravel(),
                "home": batch["home"].to_numpy().repeat(cells.shape[1]),
                "lives_here": np.tile(
                    np.arange(cells.shape[1]) < occupied.shape[1], len(batch)
                ),
            }
            hashes = combine_hashes(
                0, *(column.astype(np.uint64) for column in probes.values())
            )
            yield pa.record_batch(probes).take(
                np.sort(np.unique(hashes, return_index=True)[1])
            )

    schema = "cell long, home long, lives_here boolean"
    return df.select("scope", "home", "vector").mapInArrow(generate_probes, schema)


def _self_join_on_cell(probes: DataFrame) -> DataFrame:
    """Pair buckets by cell, reusing one shuffle for the aggregation and both sides of the join."""
    deduped_df = (
        probes.repartition("cell")
        .groupBy("cell", "home")
        .agg(F.max("lives_here").alias("lives_here"))
    )
    occupied_cells = deduped_df.filter("lives_here").select(
        "cell", F.col("home").alias("other")
    )
    pairs = deduped_df.join(occupied_cells, "cell").filter("home != other")
    ordered_pairs = pairs.select(F.least("home", "other"), F.greatest("home", "other"))
    return ordered_pairs.toDF("home", "other").distinct()
