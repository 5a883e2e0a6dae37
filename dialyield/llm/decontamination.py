"""Template-based benchmark decontamination, using only Spark SQL functions.

A test question is still leaked if its numbers and names are changed. Documents and benchmark items
are therefore normalised to templates, with typed placeholders (slots) for numbers, names and units.
Each sliding window of a document's template is hash-joined to the item windows. Aligned matches
form an occurrence, which is reported if it is long enough and fills the item's slots consistently:
where the item repeats a value, the document must repeat its replacement.

A dense window (mostly placeholders) would match any numeric table or list of names, so it is
expanded until it has as many literal tokens as a non-dense window requires, or covers the whole
item. An item with no literal tokens has no distinctive template and only matches verbatim.

Item windows are broadcast when small enough, so the corpus is scanned once and only matches are
shuffled. For larger benchmarks, a broadcast Bloom filter drops most document windows before the
shuffle join.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialyield.llm.grouping import (
    select_id_and_text,
    join_on_hash,
    filter_by_keys,
    row_key,
)
from dialyield.sources.scratch import frees_scratch, materialize

# Spelled-out numbers and units of measure (units may take a plural "s").
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet ft
yard mile mg g kg gram kilogram ounce oz pound lb ton ml l liter litre gallon cup sec second min
minute h hr hour day week month year mph kph degree percent cent dollar euro usd eur""".split()

# A run of letters, a number with its separators, a CJK character, or a currency or percent sign.
_CJK = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN = rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_CJK}]])++|[0-9]++(?:[.,][0-9]++)*+|[{_CJK}%$€£¥]"

# Applied in order to a string in which each token is preceded by a single space.
_SLOTS = (
    ("<number>", rf" (?:[0-9][^ ]*+|(?i:{'|'.join(NUMBER_WORDS)})(?![^ ]))"),
    ("<unit>", rf" (?:[%$€£¥]|(?<=<number> )(?i:(?:{'|'.join(UNITS)})s?)(?![^ ]))"),
)
_NAME = r" \p{Lu}\p{Ll}[^ ]*+"

_EXPANSIONS_SCHEMA = "array<struct<lead: int, width: int, anchor: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Window size and thresholds for detecting a benchmark item in a document."""

    window: int = 8  # window size in tokens; a shorter item forms a single window
    min_item_tokens: int = 5  # shorter items are skipped as common phrases
    min_coverage: float = 0.5  # an occurrence must cover this fraction of the item,
    min_tokens: int = 13  # or at least this many of its tokens
    min_consistency: float = (
        0.75  # fraction of a value's repeats that must share a replacement
    )


@frees_scratch
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a row per document (``doc_id``, ``text``) and matched item (``item_id``, ``text``).

    Each row describes the longest occurrence: its ``start_token`` in the document, the item's
    ``matched_tokens`` and ``coverage``, ``n_slots``, ``n_changed_slots`` (0 for a verbatim copy)
    and ``slot_consistency``. The ``text_version`` hash distinguishes texts that share a ``doc_id``.

    Matching ignores case, punctuation and whitespace. Null and empty texts never match, duplicate
    rows count once, null ids are preserved, and other columns are ignored.
    """
    item_index = materialize(_item_windows(benchmark, matching), "item-windows")
    texts = _with_templates(select_id_and_text(docs).withColumn("doc", row_key()))
    windows = _document_windows(texts, item_index, matching.window)
    matches = (
        join_on_hash(windows, item_index.drop("widening"), "key").drop("key").distinct()
    )
    occurrences = _aggregate_occurrences(matches, matching.window)
    long_enough = (F.col("coverage") >= matching.min_coverage) | (
        F.col("matched_tokens") >= matching.min_tokens
    )
    leaks = occurrences.filter(
        long_enough & (F.col("slot_consistency") >= matching.min_consistency)
    )
    rank_window = Window.partitionBy("doc", "item.item_id").orderBy(
        F.desc("matched_tokens"), "n_changed_slots", "start_token", "item", "occurrence"
    )
    return (
        leaks.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .select(
            "doc.doc_id",
            "item.item_id",
            "start_token",
            "matched_tokens",
            "coverage",
            "n_slots",
            "n_changed_slots",
            "slot_consistency",
            F.col("doc.version").alias("text_version"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark item, preserving other rows and the schema."""
    leaks = find_contamination(docs, benchmark, matching)
    contaminated_keys = leaks.select(
        F.struct("doc_id", F.col("text_version").alias("version"))
    )
    return filter_by_keys(docs, row_key(), contaminated_keys, keep=False)


def _with_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with three equal-length arrays: ``tokens``, ``template`` and ``caseless``.

    Capitalised words are ambiguous: ``template`` treats them as names and ``caseless`` does not.
    """
    tokenised_df = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0)
    )
    masked_text = F.concat_ws(" ", F.lit(""), "tokens")
    for placeholder, pattern in _SLOTS:
        masked_text = F.regexp_replace(masked_text, pattern, f" {placeholder}")
    templates = {
        "template": F.regexp_replace("text", _NAME, " <name>"),
        "caseless": F.col("text"),
    }
    return (
        tokenised_df.withColumn("text", masked_text)
        .withColumns(
            {
                name: F.split(F.lower(F.ltrim(expr)), " ")
                for name, expr in templates.items()
            }
        )
        .drop("text")
    )


def _explode_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Emit one row per ``width``-token sliding window, with offset ``at`` and a ``dense`` flag."""
    max_pos = F.size("tokens") - F.col("width")
    df = texts.withColumn(
        "at", F.explode(F.when(max_pos >= 0, F.sequence(F.lit(0), max_pos)))
    )
    slot_flags = (
        (F.col("width") > i) & _is_slot(F.col("at") + i) for i in range(window_size)
    )
    df = df.withColumn(
        "n_slots", reduce(add, (is_slot.cast("int") for is_slot in slot_flags))
    )
    return df.withColumn("dense", 2 * F.col("n_slots") > F.col("width"))


def _is_slot(pos: Column, template_col: str = "template") -> Column:
    return F.get(template_col, pos).startswith("<")


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("at") + 1, F.col("width"))


def _verbatim_key() -> Column:
    return F.xxhash64(F.split(F.lower(F.array_join(_slice_window("tokens"), " ")), " "))


def _window_expansions(window_size: int) -> Column:
    """Return the expansions of a dense item window: rightward, leftward, or to the whole item.

    Each starts ``lead`` tokens earlier, spans ``width`` tokens and has a literal at ``anchor``.
    """
    offset = F.col("at")
    literals = F.col("literals")
    min_literals = (window_size + 1) // 2
    end = offset + F.col("width")
    right = F.get(F.filter(literals, lambda pos: pos >= offset), min_literals - 1)
    left = F.try_element_at(
        F.filter(literals, lambda pos: pos < end), F.lit(-min_literals)
    )
    first = F.when(
        (offset == 0) & (F.size(literals) < min_literals), F.get(literals, 0)
    )
    spans = (
        (offset, right + 1, right),
        (left, end, left),
        (offset, F.col("item_tokens"), first),
    )
    return F.array_compact(
        F.array(
            *(
                F.when(
                    anchor.isNotNull(),
                    F.struct(
                        (offset - start).alias("lead"),
                        (stop - start).alias("width"),
                        (anchor - start).alias("anchor"),
                    ),
                )
                for start, stop, anchor in spans
            )
        )
    )


def _expand_windows(windows: DataFrame, expansions: Column) -> DataFrame:
    """Emit each original window (null ``widening``), plus all ``expansions`` of dense windows."""
    no_expansion = F.array(F.lit(None)).cast(_EXPANSIONS_SCHEMA)
    variants = F.when(F.col("dense"), F.concat(no_expansion, expansions)).otherwise(
        no_expansion
    )
    return windows.withColumn("widening", F.explode_outer(variants)).withColumns(
        {
            "at": F.col("at") - F.coalesce("widening.lead", F.lit(0)),
            "width": F.coalesce("widening.width", "width"),
        }
    )


def _document_windows(
    texts: DataFrame, item_index: DataFrame, window_size: int
) -> DataFrame:
    """Return join keys and tokens for document windows, using the index's widths and expansions."""
    shapes = item_index.select("width", F.to_json("widening")).distinct().collect()
    widths = sorted(width for width, expansion in shapes if not expansion)
    expansions = ",".join(sorted(expansion for _, expansion in shapes if expansion))
    texts_by_width = texts.withColumn(
        "width", F.explode(F.lit(widths or [window_size]))
    )
    windows = _explode_windows(texts_by_width, window_size).withColumn(
        "narrow", F.col("width")
    )
    offset = F.col("at")
    width = F.col("width")
    is_expanded = F.col("widening").isNotNull()
    is_valid_expansion = (
        (F.least(width, F.lit(window_size)) == F.col("narrow"))
        & offset.between(0, F.size("tokens") - width)
        & ~_is_slot(offset + F.col("widening.anchor"), "caseless")
    )
    windows = _expand_windows(
        windows, F.from_json(F.lit(f"[{expansions}]"), _EXPANSIONS_SCHEMA)
    )
    windows = windows.filter(~is_expanded | is_valid_expansion)
    # Only dense windows need a verbatim key; other verbatim copies match on the caseless template.
    keys = F.array(
        F.xxhash64(_slice_window("template")),
        F.when(F.col("n_slots") > 0, F.xxhash64(_slice_window("caseless"))),
        F.when(F.col("dense") & ~is_expanded, _verbatim_key()),
    )
    keyed_df = windows.withColumn("key", F.explode_outer(keys)).filter(
        F.col("key").isNotNull()
    )
    return keyed_df.select("doc", "at", "key", _slice_window("tokens").alias("found"))


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Index benchmark item windows and their slots by every join key they can match on.

    Both templates are indexed so that copies with different capitalisation still match.
    """
    text = F.col("text").cast("string")
    texts = benchmark.select(
        F.struct("item_id", F.xxhash64(text).alias("version")).alias("item"),
        text.alias("text"),
    )
    items = _with_templates(texts).select(
        "item",
        "tokens",
        F.size("tokens").alias("item_tokens"),
        F.explode(F.array_distinct(F.array("template", "caseless"))).alias("template"),
    )
    items = items.filter(F.col("item_tokens") >= matching.min_item_tokens)
    items = items.withColumns(
        {
            "width": F.least("item_tokens", F.lit(matching.window)),
            "literals": F.filter(
                F.sequence(F.lit(0), F.size("tokens") - 1), lambda i: ~_is_slot(i)
            ),
        }
    )
    positions = F.sequence(F.col("at"), F.col("at") + F.col("width") - 1)
    slots = F.transform(
        F.filter(positions, lambda pos: _is_slot(pos)),
        lambda pos: F.struct(
            pos.alias("place"), F.lower(F.col("tokens")[pos]).alias("value")
        ),
    )
    is_distinctive = ~F.col("dense") | F.col("widening").isNotNull()
    keys = F.array(
        F.when(is_distinctive, F.xxhash64(_slice_window("template"))),
        F.when(F.col("widening").isNull(), _verbatim_key()),
    )
    keyed_df = _expand_windows(
        _explode_windows(items, matching.window), _window_expansions(matching.window)
    ).select(
        "item",
        "item_tokens",
        "width",
        F.col("at").alias("item_at"),
        slots.alias("slots"),
        "widening",
        F.explode(F.array_compact(keys)).alias("key"),
    )
    return keyed_df.groupBy(
        "key", "item", "item_tokens", "width", "item_at", "widening"
    ).agg(F.max_by("slots", F.size("slots")).alias("slots"))


def _aggregate_occurrences(matches: DataFrame, drift: int) -> DataFrame:
    """Group matching windows into occurrences and compute metrics for each.

    Windows in an occurrence share the same document-to-item shift, with ``drift`` controlling the
    tolerance for inserted or deleted tokens. All steps reuse a single shuffle by document.
    """
    shift = F.col("at") - F.col("item_at")
    shift_window = Window.partitionBy("doc", "item").orderBy("shift", "at")
    df = matches.repartition("doc").withColumn("shift", shift)
    gaps = df.withColumn(
        "jump", F.col("shift") - F.lag("shift").over(shift_window) > drift // 2
    )
    numbered_df = gaps.withColumn("occurrence", F.count_if("jump").over(shift_window))

    group_cols = ["doc", "item", "item_tokens", "occurrence"]
    tokens = numbered_df.select("*", F.posexplode("found").alias("offset", "token"))
    item_pos = F.col("item_at") + F.col("offset")
    alignments = tokens.groupBy(*group_cols, "shift", item_pos.alias("place")).agg(
        F.min(F.col("at") + F.col("offset")).alias("start_token"),
        F.min(F.lower("token")).alias("token"),
        F.max(F.try_element_at(F.map_from_entries("slots"), item_pos)).alias("value"),
    )
    aligned_df = _select_best_alignments(alignments, group_cols)
    # Literal tokens have a null value, so they form one group in the next two aggregations.
    is_slot = F.col("value").isNotNull()
    min_start = F.min("start_token").alias("start_token")
    fill = F.when(is_slot, F.col("token")).alias("fill")
    fill_counts = aligned_df.groupBy(*group_cols, "value", fill).agg(
        min_start, F.count("*").alias("n")
    )
    value_stats = fill_counts.groupBy(*group_cols, "value").agg(
        min_start,
        F.sum("n").alias("n"),
        F.max("n").alias("alike"),
        _sum_if(F.col("fill") != F.col("value"), F.col("n")).alias("changed"),
    )
    consistency = F.try_divide(
        _sum_if(is_slot, F.col("alike") - 1), _sum_if(is_slot, F.col("n") - 1)
    )
    return value_stats.groupBy(*group_cols).agg(
        min_start,
        F.sum("n").alias("matched_tokens"),
        (F.sum("n") / F.col("item_tokens")).alias("coverage"),
        _sum_if(is_slot, F.col("n")).alias("n_slots"),
        F.sum("changed").alias("n_changed_slots"),
        F.coalesce(consistency, F.lit(1.0)).alias("slot_consistency"),
    )


def _select_best_alignments(alignments: DataFrame, group_cols: list[str]) -> DataFrame:
    """Align item positions one-to-one with document tokens, choosing the best shift for each.

    A repetitive template also matches at incorrect shifts. Shifts are ranked by most positions
    covered, then fewest inconsistent slots, then fewest changed slots.
    """

    def partition_by(*columns: str) -> WindowSpec:
        return Window.partitionBy(*group_cols, *columns)

    token, value = F.col("token"), F.col("value")
    df = alignments.withColumn(
        "alike", F.count("*").over(partition_by("shift", "value", "token"))
    )
    most_common_token = (
        F.max(F.struct("alike", "token")).over(partition_by("shift", "value")).token
    )
    df = df.withColumn(
        "stray", value.isNotNull() & (token != most_common_token)
    ).withColumns(
        {
            "support": F.count("*").over(partition_by("shift")),
            "strays": F.count_if("stray").over(partition_by("shift")),
            "changes": F.count_if(token != value).over(partition_by("shift")),
        }
    )
    for pos_col in ("start_token", "place"):
        rank_window = partition_by(pos_col).orderBy(
            F.desc("support"), "strays", "changes", "shift"
        )
        df = df.withColumn("rank", F.row_number().over(rank_window)).filter("rank = 1")
    return df.select(*alignments.columns)


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
