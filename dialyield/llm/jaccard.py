"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., VLDB 2017).

1. *Prefix filtering.* Sets are sorted rarest shingle first, so similar sets share a token in their
   short prefixes. Identical sets are deduplicated, and sets with too many unique shingles are pruned.
2. *Answer-level skipping.* The remaining sets are grouped into families by MinHash. Each set is
   stored as a delta from the family's most typical set, the pivot. Sets similar to their pivot probe
   as one unit, and their overlaps are derived from the pivot's using only the deltas.
3. *Index-level skipping.* A token's posting list of units is split into blocks by set size, each
   sorted by token position. A probe skips a block whose first entry fails the position filter, and
   otherwise stops at the first entry that does.
4. The remaining candidate unit pairs are verified in tiles of bounded size.

When computing components, sets similar to the same pivot are never compared with each other, so cost
is linear in the size of a large near-duplicate cluster. Shingles are compared by 56-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import or_zero
from dialyield.llm.components import connected_components, find_tile_roots
from dialyield.llm.grouping import (
    broadcast_if_small,
    select_id_and_text,
    filter_by_keys,
    with_group_totals,
)
from dialyield.llm.shingles import ShingleOrder, estimated_count, fit_shingle_order
from dialyield.llm.text_arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    offsets_to_run_ids,
    positions_within_runs,
    split_text_batches,
)
from dialyield.sources.scratch import frees_scratch, materialize

_WITNESSES_PER_MISSING_TOKEN = (
    1.65  # higher prunes more sets early but enlarges the first shuffle
)
_INDEX_BLOCK = 4096  # approximate maximum entries per posting list block
_TOKEN_STEP = 2048  # tokens per chunk when multiplying delta matrices
# Hashes benefit from neither compression nor dictionary encoding.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. The last three affect only performance, never the result."""

    width: int = 5  # words per shingle
    percent: int = 80  # minimum Jaccard similarity, as a percentage
    counter_bits: int = (
        22  # frequency table size; increase for larger corpora, up to 26
    )
    block_sets: int = 256  # approximate maximum sets per tile side
    block_shingles: int = 1 << 17  # approximate maximum shingles per tile side

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold in integer arithmetic. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@frees_scratch
def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Words are split on ASCII
    whitespace. Rows with null text, no words or a null ``doc_id`` have no links, and a null
    ``doc_id`` gets a null component. Rows that share a ``doc_id`` are in one component. Other columns
    are ignored.
    """
    members, blocks = _prepare_sets_and_blocks(select_id_and_text(docs), similarity)
    duplicate_edges = members.select("doc_id", "first_id")
    pivot_edges = blocks.filter("near_pivot").select(
        F.explode("sets.doc_id"), "pivot_id"
    )
    verified_edges = _verify(
        _build_tiles(blocks, similarity, within_units=False),
        similarity,
        every_pair=False,
    )
    roots = connected_components(
        verified_edges.union(duplicate_edges).union(pivot_edges)
    )
    return members.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first result has ``a < b`` and their ``overlap``; a set's ID is its smallest ``doc_id``.
    The second has that ID as ``first_id`` for every row of ``docs``, or null if the row can't link.
    The number of pairs is quadratic in the size of a near-duplicate cluster.
    """
    members, blocks = _prepare_sets_and_blocks(select_id_and_text(docs), similarity)
    pairs = _verify(
        _build_tiles(blocks, similarity, within_units=True), similarity, every_pair=True
    )
    return pairs.filter("a < b").distinct(), members.select(
        "doc_id", "n_shingles", "first_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated. All null-``doc_id`` rows are kept.
    """
    id_counts = (
        jaccard_components(docs, similarity).groupBy("doc_id", "component_id").count()
    )
    is_duplicate = F.col("doc_id") != F.col("component_id")
    is_repeated_id = F.col("count") > 1
    affected_ids = materialize(
        id_counts.filter(is_duplicate | is_repeated_id), "duplicate-ids"
    )
    doc_id = F.col("doc_id").cast("long")
    unique_docs = filter_by_keys(
        docs, doc_id, affected_ids.select("doc_id"), keep=False
    )
    repeated_ids = affected_ids.filter(~is_duplicate).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_keys(docs, doc_id, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _prepare_sets_and_blocks(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the blocks of distinct candidate sets."""
    if not 0 < similarity.percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    order = fit_shingle_order(texts, similarity.width, similarity.counter_bits)
    profiles = materialize(
        _build_set_profiles(texts, order, similarity),
        "set-profiles",
        **_UNCOMPRESSED_OPTIONS,
    )
    summaries = profiles.drop("witnesses")
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    valid_members = with_group_totals(
        summaries.filter(can_link),
        ["digest", "second_digest"],
        "doc_id",
        first_id=(F.min, "doc_id"),
    )
    members = materialize(
        valid_members.unionByName(summaries.filter(~can_link), True), "set-members"
    )

    # High-frequency tokens are never witnesses, which bounds the size of each window partition.
    postings = profiles.select("digest", F.explode("witnesses").alias("token"))
    token_window = Window.partitionBy("token")
    flagged_postings = postings.withColumn(
        "met", F.min("digest").over(token_window) < F.max("digest").over(token_window)
    )
    shared_counts = flagged_postings.filter("met").distinct().groupBy("digest").count()
    distinct_sets = members.filter(F.col("doc_id") == F.col("first_id")).join(
        shared_counts, "digest", "left"
    )
    candidate_ids = materialize(
        distinct_sets.filter(or_zero("count") >= F.col("needed")).select("doc_id"),
        "contenders",
    )
    sets = _build_ordered_sets(
        filter_by_keys(texts, F.col("doc_id"), candidate_ids), order, similarity
    )
    blocks = _build_blocks(
        materialize(sets, "sets", **_UNCOMPRESSED_OPTIONS), similarity
    )
    return members, materialize(blocks, "set-blocks", **_UNCOMPRESSED_OPTIONS)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    indices = np.flatnonzero(mask)
    return to_list_array(values[indices], np.searchsorted(indices, offsets))


def _build_set_profiles(
    texts: DataFrame, order: ShingleOrder, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each set's size, 128-bit digest, witnesses, and required number of shared witnesses.

    Witnesses are shingles sampled consistently across sets, so one that no other set lists is unique
    to its set. A set with more unique witnesses than a similar set could lack is safe to prune.
    """
    sample_rate = _WITNESSES_PER_MISSING_TOKEN * (101 - similarity.percent) / 100

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, offsets = order.sets(batch["text"])
            sizes = np.diff(offsets)
            max_missing = sizes * (100 - similarity.percent) // 100
            is_witness = ((tokens & 255) < 256 * sample_rate) & (
                tokens < order.first_crowded
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": _segment_sums(
                        mix64(tokens.view(np.uint64)).view(np.int64), offsets
                    ),
                    "second_digest": _segment_sums(tokens, offsets),
                    "needed": _segment_sums(is_witness, offsets) - max_missing,
                    "witnesses": _filter_lists(tokens, offsets, is_witness),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        "doc_id long, n_shingles long, digest long, second_digest long, needed long,"
        " witnesses array<long>",
    )


def _build_ordered_sets(
    texts: DataFrame, order: ShingleOrder, similarity: SimilarityConfig
) -> DataFrame:
    """Build the full shingle sets, each with its family and a frequency score for its rarest tokens.

    The family key combines the size bucket with the MinHash of the more frequent half. That half
    excludes tokens specific to one near-duplicate, so a large cluster maps to few families.
    """

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, offsets = order.sets(batch["text"])
            sizes = np.diff(offsets)
            is_frequent = positions_within_runs(sizes) >= np.repeat(sizes // 2, sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "tokens": to_list_array(tokens, offsets),
                    "draws": _filter_lists(
                        mix64(tokens.view(np.uint64)).view(np.int64),
                        offsets,
                        is_frequent,
                    ),
                }
            )

    sets = texts.mapInArrow(
        build_sets, "doc_id long, size long, tokens array<long>, draws array<long>"
    )
    prefix = _prefix(similarity)
    token_sum = F.aggregate(prefix, F.lit(0.0), lambda acc, token: acc + token)
    return (
        sets.filter("size > 0")
        .withColumns(
            {
                "family": F.xxhash64(F.array_min("draws"), F.floor(F.log2("size"))),
                "typicality": token_sum / F.size(prefix),
            }
        )
        .drop("draws")
    )


def _prefix(similarity: SimilarityConfig) -> Column:
    """Return the prefix used for filtering: one more token than a similar set could lack."""
    return F.expr(f"slice(tokens, 1, size * {100 - similarity.percent} div 100 + 1)")


def _build_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split families into blocks, each holding a pivot and sets delta-encoded against it.

    A family's near-pivot blocks form one ``unit``. Every other block is a separate unit.
    """
    block_fraction = F.greatest(
        F.col("size") / similarity.block_shingles, F.lit(1 / similarity.block_sets)
    )
    large_families = (
        sets.groupBy("family")
        .agg(F.ceil(F.sum(block_fraction)).alias("parts"))
        .filter("parts > 1")
    )
    sized_df = sets.join(
        broadcast_if_small(materialize(large_families, "large-families")),
        "family",
        "left",
    )
    sized_df = sized_df.fillna({"parts": 1})
    pivots = (
        sized_df.groupBy("family", "parts")
        .agg(F.max(F.struct("typicality", "doc_id", "tokens")).alias("best"))
        .select(
            "family",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.col("best.doc_id").alias("pivot_id"),
            F.col("best.tokens").alias("pivot"),
        )
    )
    salted_df = sized_df.withColumn("part", F.pmod(F.hash("doc_id"), F.col("parts")))
    sets_with_pivot = salted_df.join(pivots, ["family", "part"])
    deltas = sets_with_pivot.withColumns(
        {
            "added": F.array_except("tokens", "pivot"),
            "removed": F.array_except("pivot", "tokens"),
        }
    )
    is_near_pivot = similarity.links(
        F.col("size") - F.size("added"), F.col("size"), F.size("pivot")
    )
    return (
        deltas.groupBy("family", "part", "pivot_id", is_near_pivot.alias("near_pivot"))
        .agg(
            F.first("pivot").alias("pivot"),
            F.collect_list(F.struct("doc_id", "size", "added", "removed")).alias(
                "sets"
            ),
            F.collect_list(F.struct("size", _prefix(similarity).alias("prefix"))).alias(
                "prefixes"
            ),
        )
        .withColumn(
            "unit", F.xxhash64("family", F.when(~F.col("near_pivot"), F.col("part")))
        )
    )


def _find_candidate_unit_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Find unit pairs that share a prefix token and pass the position filter.

    A position is expressed as its ``reach``: the size of the largest set that could still be
    similar if no earlier token were shared. Reach decreases as the position increases.
    """
    tokens = blocks.select("unit", F.inline("prefixes")).select(
        "unit", "size", F.posexplode("prefix").alias("position", "token")
    )
    max_match_size = F.expr(f"(size - position) * {100 + percent} div {percent} - size")
    postings = tokens.groupBy("token", "unit").agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )
    num_salts = F.ceil(estimated_count(F.col("token")) / _INDEX_BLOCK)
    index = postings.groupBy(
        "token", F.col("size").alias("block_size"), F.pmod("unit", num_salts)
    ).agg(
        F.sort_array(F.collect_list(F.struct("reach", "unit")), asc=False).alias(
            "block"
        )
    )
    # In each pair, the unit with the larger sets is the probe side.
    probed_blocks = postings.join(index, "token").filter(
        (F.col("block_size") <= F.least("size", "reach"))
        & (F.col("block")[0].reach >= F.col("size"))
    )

    def binary_search_step(offset, step):
        can_advance = F.get("block", offset + step - 1).reach >= F.col("size")
        return F.when(can_advance, offset + step).otherwise(offset)

    exponents = F.sequence(F.floor(F.log2(F.size("block"))).cast("int") + 1, F.lit(0))
    steps = F.transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))
    matches = F.slice("block", 1, F.aggregate(steps, F.lit(0), binary_search_step))
    pairs = probed_blocks.select("unit", F.explode(matches.unit).alias("other")).filter(
        "unit != other"
    )
    return pairs.select(
        F.least("unit", "other"), F.greatest("unit", "other")
    ).distinct()


def _build_tiles(
    blocks: DataFrame, similarity: SimilarityConfig, within_units: bool
) -> DataFrame:
    """Return the block pairs to verify, as the columns ``left`` and ``right``."""
    self_join_units = (
        (blocks if within_units else blocks.filter("NOT near_pivot"))
        .select("unit")
        .distinct()
    )
    unit_pairs = _find_candidate_unit_pairs(blocks, similarity.percent).union(
        self_join_units.select("unit", "unit")
    )
    tiles = unit_pairs.toDF("left_unit", "right_unit")
    for side in ("left", "right"):
        parts = blocks.select("unit", "part").toDF(f"{side}_unit", f"{side}_part")
        tiles = tiles.join(parts, f"{side}_unit")
    tiles = tiles.filter("left_unit != right_unit OR left_part <= right_part")
    for side in ("left", "right"):
        join_keys = [f"{side}_unit", f"{side}_part"]
        tiles = tiles.join(
            blocks.select("unit", "part", F.struct("pivot", "sets")).toDF(
                *join_keys, side
            ),
            join_keys,
        )
    return tiles.select("left", "right")


class _Block:
    """Executor-side view of a block. Delta i adds (sign 1) or removes (-1) a token for one set."""

    def __init__(self, block: pa.StructScalar) -> None:
        ids, sizes, added, removed = block["sets"].values.flatten()
        (added, added_offsets), (removed, removed_offsets) = flatten_list_array(
            added
        ), flatten_list_array(removed)
        self.pivot = block["pivot"].values.to_numpy()
        self.ids = ids.to_numpy()
        self.sizes = sizes.to_numpy()
        self.tokens = np.concatenate([added, removed])
        self.sets = np.concatenate(
            [offsets_to_run_ids(added_offsets), offsets_to_run_ids(removed_offsets)]
        )
        self.signs = np.repeat([1, -1], [len(added), len(removed)])

    def gain_on(self, other: np.ndarray) -> np.ndarray:
        """Return each set's overlap with the sorted set ``other``, minus the pivot's overlap."""
        signs = self.signs * _isin_sorted(self.tokens, other)
        return np.bincount(self.sets, signs, len(self.ids)).astype(np.int64)

    def changes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the delta signs for the given sorted tokens, as a matrix with one row per set."""
        mask = _isin_sorted(self.tokens, tokens)
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[self.sets[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return matrix


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _intersection_sizes(left: _Block, right: _Block) -> np.ndarray:
    """Compute a tile's intersection sizes from pivots and deltas by expanding (p + d)(q + e)."""
    pivot_overlap = np.count_nonzero(_isin_sorted(left.pivot, right.pivot))
    overlaps = (
        pivot_overlap + left.gain_on(right.pivot)[:, None] + right.gain_on(left.pivot)
    )
    changed_in_both = np.intersect1d(left.tokens, right.tokens)
    for start in range(0, len(changed_in_both), _TOKEN_STEP):
        tokens = changed_in_both[start : start + _TOKEN_STEP]
        overlaps += (left.changes_of(tokens) @ right.changes_of(tokens).T).astype(
            np.int64
        )
    return overlaps


def _verify(
    tiles: DataFrame, similarity: SimilarityConfig, every_pair: bool
) -> DataFrame:
    """Return each tile's links: all pairs, or one edge per set that preserves connectivity."""
    columns = ["a", "b", "overlap"] if every_pair else ["a", "b"]

    def find_links(left: _Block, right: _Block) -> np.ndarray:
        overlaps = _intersection_sizes(left, right)
        adjacency = similarity.links(overlaps, left.sizes[:, None], right.sizes)
        if not every_pair:
            ids = np.concatenate([left.ids, right.ids])
            roots = find_tile_roots(adjacency, left.ids, right.ids)
            return np.stack([ids, roots])[:, ids != roots]
        rows, cols = np.nonzero(adjacency)
        return np.stack(
            [*np.sort([left.ids[rows], right.ids[cols]], axis=0), overlaps[adjacency]]
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 32):
                pairs = zip(*batch.slice(start, 32).columns)
                links = np.hstack(
                    [find_links(_Block(left), _Block(right)) for left, right in pairs]
                )
                yield pa.record_batch(list(links), columns)

    return tiles.mapInArrow(
        verify_batches, ", ".join(f"{name} long" for name in columns)
    )
