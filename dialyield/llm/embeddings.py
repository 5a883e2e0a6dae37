"""Near-duplicate detection for embeddings using E8 lattice hashing and cosine verification.

1. Identical vectors are deduplicated into one weighted vector. Candidate search runs on each distinct
   vector's ``home`` bucket (its cell in the first hash table) and shuffles only keys.
2. A bucket that has a candidate match or contains multiple vectors forms a ``unit``. An oversized
   bucket forms two: a core of vectors within a small angle of a pivot, and the remaining vectors.
3. When the triangle inequality guarantees that all vectors in two cores are linked, link counts are
   derived from the cores' total weights. Cost is therefore linear for a cluster of near-duplicates.
4. The remaining unit pairs are verified in bounded-size tiles, with one matrix product per tile.

Each vector pair belongs to one unit pair, so links are counted once without being enumerated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dialyield.llm.cell_search import find_candidate_bucket_pairs, with_home_bucket
from dialyield.llm.components import connected_components, find_tile_roots
from dialyield.llm.grouping import (
    broadcast_if_small,
    filter_by_keys,
    set_default_arrow_batch_size,
    get_shuffle_partitions,
    with_group_totals,
)
from dialyield.llm.lattice import Lattice, normalise_vectors
from dialyield.sources.scratch import frees_scratch, materialize

_ANGLE_TOLERANCE = 1e-6  # Radians; well above the floating-point error of arccos


@frees_scratch
def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    lattice: Lattice = Lattice(),
    block_vectors: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label``, are candidates in the hash tables, and have an
    ``embedding`` cosine similarity of at least ``min_cosine`` in double precision. ``n_links`` counts
    directly linked rows. The smallest ``vec_id`` in a component is its ID and is marked as ``kept``.

    A row has no links if its ID, label or vector is null, or if the vector is zero or contains a null
    or non-finite element. Vectors of different lengths are never linked. Each duplicate row counts
    separately, and rows with the same ``vec_id`` belong to one component. Other columns are ignored.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    set_default_arrow_batch_size(embeddings.sparkSession)
    rows = _with_digests(embeddings)
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
    )
    vectors = materialize(
        with_home_bucket(distinct_vectors, lattice, min_cosine), "vectors"
    )
    multi_vector_buckets = vectors.groupBy("home").count().filter("count > 1")
    cross_bucket_pairs = find_candidate_bucket_pairs(vectors, lattice, min_cosine)
    bucket_pairs = materialize(
        cross_bucket_pairs.union(multi_vector_buckets.select("home", "home")),
        "home-pairs",
    )

    candidate_buckets = bucket_pairs.select(
        F.explode(F.array("home", "other"))
    ).distinct()
    candidate_vectors = filter_by_keys(
        vectors, F.col("home"), materialize(candidate_buckets, "involved-homes")
    )
    # Both core radii plus the angle between their pivots must fit within the maximum link angle.
    max_angle = math.acos(min_cosine)
    unit_vectors = _assign_units(
        candidate_vectors, multi_vector_buckets, block_vectors, core_angle=max_angle / 3
    )
    blocks = materialize(
        _build_blocks(materialize(unit_vectors, "units"), block_vectors),
        "vector-blocks",
    )
    unit_pairs = materialize(
        _build_unit_pairs(bucket_pairs, blocks, max_angle), "unit-pairs"
    )

    guaranteed_pairs = unit_pairs.filter("all_link")
    verified_links = _verify(
        _build_tiles(unit_pairs.filter("NOT all_link"), blocks), min_cosine
    )
    links = materialize(
        verified_links.unionByName(_guaranteed_links(guaranteed_pairs, blocks)),
        "vector-links",
    )
    members = materialize(_with_link_counts(rows, vectors, links), "vector-members")
    edges = (
        members.select("vec_id", "first_id")
        .union(links.select("first_id", "root"))
        .union(guaranteed_pairs.select("left.first_id", "right.first_id"))
    )
    roots = connected_components(edges.toDF("a", "b"))
    component_id = F.coalesce("root", "vec_id")
    return members.join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add ``scope`` (a hash of label and length) and a 128-bit ``digest`` (null for invalid rows)."""
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )

    def salted_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), "label", vector).alias(salt)

    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("scope"),
        F.when(is_valid, F.struct(salted_hash("high"), salted_hash("low"))).alias(
            "digest"
        ),
    )


@F.arrow_udf(DoubleType())
def _angle(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the angle between two equal-length vectors, or null if either is null."""
    sizes = np.minimum(
        *(side.value_lengths().fill_null(0).to_numpy() for side in (left, right))
    )
    cosines = np.zeros(len(sizes))
    for size in np.unique(sizes[sizes > 0]):
        left_vectors, right_vectors = (
            normalise_vectors(side.filter(sizes == size)) for side in (left, right)
        )
        cosines[sizes == size] = (left_vectors * right_vectors).sum(axis=1)
    return pa.array(np.arccos(cosines.clip(-1, 1)), mask=sizes == 0)


def _assign_units(
    vectors: DataFrame, counts: DataFrame, block_vectors: int, core_angle: float
) -> DataFrame:
    """Add ``unit`` and, for core vectors, the ``angle`` to the bucket's pivot.

    A bucket is oversized if it contains more than ``block_vectors`` vectors. Its pivot, the vector
    with the smallest digest, is replicated to each ``part`` for a salted join.
    """
    num_parts = F.ceil(F.col("count") / block_vectors).alias("parts")
    oversized_buckets = materialize(
        counts.select("home", num_parts).filter("parts > 1"), "crowds"
    )
    oversized_buckets = broadcast_if_small(oversized_buckets)
    salted_vectors = vectors.join(oversized_buckets, "home").withColumn(
        "part", F.pmod("digest.low", "parts")
    )
    pivots = salted_vectors.groupBy("home", "parts").agg(
        F.min_by("vector", "digest").alias("pivot")
    )
    replicated_pivots = pivots.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    angle = _angle("vector", "pivot")
    with_angles = salted_vectors.join(replicated_pivots, ["home", "part"]).select(
        *vectors.columns, F.when(angle <= core_angle, angle).alias("angle")
    )
    all_vectors = with_angles.unionByName(
        vectors.join(oversized_buckets, "home", "left_anti"), True
    )
    return all_vectors.withColumn("unit", F.xxhash64("home", F.isnull("angle")))


def _build_blocks(unit_vectors: DataFrame, block_vectors: int) -> DataFrame:
    """Split units into blocks of about ``block_vectors`` vectors, with summary statistics for each."""
    with_unit_sizes = with_group_totals(
        unit_vectors, ["unit"], "digest", size=(F.sum, F.lit(1))
    )
    part = F.pmod("digest.low", F.ceil(F.col("size") / block_vectors))
    return with_unit_sizes.groupBy("home", "unit", part.alias("part")).agg(
        F.collect_list(F.struct("digest", "first_id", "weight", "vector")).alias(
            "vectors"
        ),
        F.sum("weight").alias("weight"),
        F.min("first_id").alias("first_id"),
        F.max("angle").alias("radius"),
        F.min(F.when(F.isnotnull("angle"), F.struct("digest", "vector"))).alias(
            "pivot"
        ),
    )


def _build_unit_pairs(
    bucket_pairs: DataFrame, blocks: DataFrame, max_angle: float
) -> DataFrame:
    """Expand candidate bucket pairs into ``left`` and ``right`` unit pairs.

    ``all_link`` is true when the triangle inequality guarantees that every vector pair is linked.
    """
    summary = F.struct(
        "unit",
        (F.max("part") + 1).alias("parts"),
        F.sum("weight").alias("weight"),
        F.min("first_id").alias("first_id"),
        F.max("radius").alias("radius"),
        F.min("pivot").vector.alias("pivot"),
    )
    units = blocks.groupBy("home", "unit").agg(summary).drop("unit")
    unit_pairs = (
        bucket_pairs.join(units.toDF("home", "left"), "home")
        .join(units.toDF("other", "right"), "other")
        .filter(
            (F.col("home") != F.col("other"))
            | (F.col("left.unit") <= F.col("right.unit"))
        )
    )
    angle_upper_bound = (
        F.col("left.radius")
        + _angle("left.pivot", "right.pivot")
        + F.col("right.radius")
    )
    return unit_pairs.select(
        *(
            F.col(side).dropFields("radius", "pivot").alias(side)
            for side in ("left", "right")
        ),
        F.coalesce(
            angle_upper_bound + _ANGLE_TOLERANCE <= max_angle, F.lit(False)
        ).alias("all_link"),
    )


def _guaranteed_links(unit_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return link counts and roots for fully linked unit pairs, in the same schema as ``_verify``."""
    is_self_pair = F.col("left.unit") == F.col("right.unit")
    symmetric_pairs = unit_pairs.select("left", "right").union(
        unit_pairs.filter(~is_self_pair).select("right", "left")
    )
    neighbour_totals = symmetric_pairs.groupBy(F.col("left.unit").alias("unit")).agg(
        F.sum("right.weight").alias("partners"),
        F.min("right.first_id").alias("root"),
        F.max(is_self_pair).alias("with_itself"),
    )
    linked_blocks = blocks.join(
        broadcast_if_small(materialize(neighbour_totals, "partners")), "unit"
    )
    linked_vectors = linked_blocks.select(
        F.inline("vectors"), "partners", "root", "with_itself"
    )
    self_weight = F.when(F.col("with_itself"), F.col("weight")).otherwise(0)
    n_links = (F.col("partners") - self_weight).alias("n_links")
    return linked_vectors.select("digest", "first_id", n_links, "root")


def _build_tiles(unit_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand unit pairs into tiles (block pairs) and join their vectors.

    Block indices are paired before the join and repartitioned after each explode, so a large unit's
    tiles are distributed across all tasks.
    """
    tiles = unit_pairs.select("left.unit", "left.parts", "right.unit", "right.parts")
    tiles = tiles.toDF("left_unit", "left_parts", "right_unit", "right_parts")
    for side in ("left", "right"):
        part = F.explode(F.sequence(F.lit(0), F.col(f"{side}_parts") - 1))
        tiles = tiles.withColumn(f"{side}_part", part)
        tiles = tiles.repartition(get_shuffle_partitions(tiles), *tiles.columns)
    tiles = tiles.filter("left_unit != right_unit OR left_part <= right_part")
    for side in ("left", "right"):
        join_keys = [f"{side}_unit", f"{side}_part"]
        tiles = tiles.join(
            blocks.select("unit", "part", "vectors").toDF(*join_keys, side), join_keys
        )
    is_self_pair = F.expr("left_unit = right_unit AND left_part = right_part")
    return tiles.select("left", "right", is_self_pair.alias("inner"))


def _tile_links(
    left: pa.StructArray, right: pa.StructArray, is_self_pair: bool, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    cosines = (
        normalise_vectors(left.field("vector"))
        @ normalise_vectors(right.field("vector")).T
    )
    adjacency = (
        np.triu(cosines >= min_cosine, 1) if is_self_pair else cosines >= min_cosine
    )
    if not adjacency.any():
        return
    tile_vectors = pa.concat_arrays([left, right])
    ids, weights = (
        np.split(tile_vectors.field(name).to_numpy(), [len(left)])
        for name in ("first_id", "weight")
    )
    n_links = np.concatenate([adjacency @ weights[1], weights[0] @ adjacency])
    yield pa.record_batch(
        {
            "digest": tile_vectors.field("digest"),
            "first_id": tile_vectors.field("first_id"),
            "n_links": n_links,
            "root": find_tile_roots(adjacency, *ids),
        }
    ).filter(n_links > 0)


def _verify(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the link count and smallest reachable ID for each linked vector in each tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_batches = [
                links
                for left, right, is_self_pair in zip(*batch.columns)
                for links in _tile_links(
                    left.values, right.values, is_self_pair.as_py(), min_cosine
                )
            ]
            if link_batches:
                yield pa.concat_batches(link_batches)

    schema = (
        "digest struct<high: long, low: long>, first_id long, n_links long, root long"
    )
    return tiles.mapInArrow(verify_batches, schema)


def _with_link_counts(
    rows: DataFrame, vectors: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each ``vec_id`` with its vector's ``first_id`` and ``n_links`` (null for invalid rows)."""
    duplicate_links = vectors.select(
        "digest", "first_id", (F.col("weight") - 1).alias("n_links")
    )
    counts = (
        duplicate_links.unionByName(links.drop("root"))
        .groupBy("digest", "first_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    ids = rows.select("vec_id", "digest")
    # Materialize the counts so AQE can split partitions skewed by heavily duplicated vectors.
    valid_rows = ids.join(materialize(counts, "link-counts"), "digest")
    return valid_rows.unionByName(ids.filter("digest IS NULL"), True).drop("digest")
