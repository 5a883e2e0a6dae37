"""Count distinct leads per segment and bucket, the data-intensive stage of an exhaustion curve.

A bucket is an attempt number or a lead age. Each count function returns, per segment and bucket:

``dialled``, ``connected``
    distinct leads with an attempt, and with a connect, in the bucket;
``first_connected``
    leads for which this is the lowest bucket with a connect;
``leads``
    leads attributed to this bucket. Each is in exactly one, so these sum to the segment's leads.

Attempts with a null lead id produce a row for their bucket but are excluded from all these counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_date
from dialyield.functions.numeric import flag, sum_if
from dialyield.operators.facts import COPIES_COLUMN, get_row_weight
from dialyield.operators.skew import HotKeySplit, explode_range, get_fan_out_partitions
from dialyield.settings import Rollup
from dialyield.sources.scratch import materialize

SEGMENT = "planning_cluster"
DEPTH = "n_tentativa"
AGE = "dias_vida"
MEASURES = ("dialled", "connected", "first_connected", "leads")


def expand_segments(df: DataFrame, rollups: Sequence[Rollup]) -> DataFrame:
    """Explode each row into one for its product and one for every rollup that includes it."""
    if not rollups:
        return df
    product = F.col(SEGMENT)
    rollup_names = [
        (
            F.when(product.isin(list(rollup.products)), rollup.name)
            if rollup.products
            else F.lit(rollup.name)
        )
        for rollup in rollups
    ]
    return df.withColumn(SEGMENT, F.explode(F.array(product, *rollup_names))).dropna(
        subset=SEGMENT
    )


def lead_age(zone: str) -> Column:
    """Return calendar days from import to call: null if not imported, negative if imported later."""
    return F.datediff("call_date", local_date("ts_imported", zone)).alias(AGE)


def observed_depth_counts(
    facts: DataFrame, rollups: Sequence[Rollup], by: Sequence[str] = ()
) -> DataFrame:
    """Count leads by attempt number in any subset of facts; a lead counts only where it has a row.

    A lead's attempt numbers are packed into 64-bit words before segment expansion, and identical
    words are aggregated before unpacking. Partitioning by word spreads long histories across tasks.
    """
    keys = [SEGMENT, *by]
    word_index = F.col("at")
    depth = F.col(DEPTH)
    bitmaps = (
        facts.withColumn("word", _word_index(depth))
        .repartition(get_fan_out_partitions(facts), "id_lead", "word")
        .groupBy(*keys, "id_lead", "word")
        .agg(
            F.bit_or(_bit_mask(depth)).alias("dials"),
            F.bit_or(_bit_mask(_connect_number())).alias("connects"),
            F.min(depth).alias("lowest"),
            F.min(_connect_number()).alias("first"),
        )
    )
    # Aggregate at two levels at once: per lead (``at`` is null), and per lead and word.
    per_lead = (
        expand_segments(bitmaps, rollups)
        .withColumn("at", F.explode(F.array(F.lit(None), "word")))
        .groupBy(*keys, "id_lead", "at")
        .agg(
            *(F.bit_or(name).alias(name) for name in ("dials", "connects")),
            *(F.min(name).alias(name) for name in ("lowest", "first")),
        )
    )
    min_depth = F.col("lowest")
    min_connect = F.col("first")
    word_measures = F.array(
        _measure_bitmap("dialled", word_index, F.col("dials")),
        _measure_bitmap("connected", word_index, F.col("connects")),
    )
    lead_measures = F.array(
        _measure_bitmap("leads", _word_index(min_depth), _bit_mask(min_depth)),
        _measure_bitmap(
            "first_connected", _word_index(min_connect), _bit_mask(min_connect)
        ),
    )
    measures = F.inline(
        F.when(word_index.isNotNull(), word_measures).otherwise(lead_measures)
    )
    return _count_bitmaps(per_lead.select(*keys, "id_lead", measures), keys)


def _word_index(depth: Column) -> Column:
    return F.shiftright(depth.cast("long"), 6)


def _bit_mask(depth: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(depth, 64).cast("int")
    )


def _measure_bitmap(measure: str, word_index: Column, bits: Column) -> Column:
    """Build a struct counting a lead towards ``measure`` at each attempt number set in ``bits``."""
    return F.struct(
        F.lit(MEASURES.index(measure)).alias("measure"),
        word_index.alias("word"),
        bits.alias("bits"),
    )


def _count_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    exploded_df = (
        bitmaps.dropna(subset="bits")
        .groupBy(*keys, "measure", "word", "bits")
        .agg(F.count("id_lead").alias("weight"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("bits", "place") == 1)
        .withColumn(DEPTH, F.col("word") * 64 + F.col("place"))
    )
    return exploded_df.groupBy(*keys, DEPTH).agg(*_measure_sums())


def extract_milestones(
    facts: DataFrame, by: Sequence[str] = (), max_columns: Sequence[str] = ()
) -> DataFrame:
    """Reduce complete histories of numbered facts to each lead's connects and last non-connect.

    A complete history is numbered from 1 without gaps, so these rows fully describe it. A connect's
    copies range from ``connect_at`` to its ``n_tentativa``. ``by`` adds grouping columns;
    ``max_columns`` are aggregated to their maximum.
    """
    connect_at = _connect_number().alias("connect_at")
    return facts.groupBy("id_lead", SEGMENT, *by, "is_connect", connect_at).agg(
        F.max(F.col(DEPTH) + get_row_weight(facts) - 1).alias(DEPTH),
        *(F.max(name).alias(name) for name in max_columns),
    )


def _connect_number() -> Column:
    return F.when(F.col("is_connect") == 1, F.col(DEPTH))


def first_connect() -> Column:
    """Aggregate ``extract_milestones`` output to the lowest attempt number with a connect."""
    return F.min("connect_at")


def depth_runs(milestones: DataFrame, rollups: Sequence[Rollup]) -> DataFrame:
    """Compute run-length encoded counts from materialized ``extract_milestones`` output.

    Rows appear only at attempt numbers where a count may change, including each lead's last number
    and the one after it. All numbers in a run score the same, so cut-offs match the full curve.
    """
    expanded_df = expand_segments(milestones, rollups)
    lead_keys = [SEGMENT, "id_lead"]
    per_lead = expanded_df.groupBy(*lead_keys).agg(
        F.max(DEPTH).alias("depth"), first_connect().alias("first")
    )
    connects = expanded_df.filter(F.col("is_connect") == 1)
    low = F.col("connect_at")
    if rollups:
        # Connect ranges from two products may overlap; trim them so the lead is counted once.
        split = HotKeySplit.plan(connects, lead_keys, ["connect_at", DEPTH])
        connects = split.max_before(split.spread(connects), {"covered": F.col(DEPTH)})
        low = F.greatest(low, F.col("covered") + 1)
    spans = per_lead.select(*lead_keys, F.inline(_history_spans())).unionByName(
        connects.select(
            *lead_keys, F.inline(F.array(_span("connected", low, F.col(DEPTH))))
        )
    )
    boundaries = F.stack(
        F.lit(3), "low", F.lit(1), "high", F.lit(0), F.col("high") + 1, F.lit(-1)
    )
    deltas = (
        spans.filter(F.col("low") <= F.col("high"))
        .select(*lead_keys, "measure", boundaries.alias(DEPTH, "sign"))
        .withColumn("weight", F.col("sign") * flag(F.col("id_lead").isNotNull()))
        .groupBy(SEGMENT, DEPTH)
        .agg(*_measure_sums(), F.sum("sign").alias("open_spans"))
    )
    deltas = materialize(deltas, "count-steps")
    columns = (*MEASURES, "open_spans")
    split = HotKeySplit.search(deltas, [SEGMENT], [DEPTH])
    counts = split.sum_before(
        split.spread(deltas), {f"{c}_before": F.col(c) for c in columns}
    )
    counts = counts.withColumns(
        {name: F.col(name) + F.col(f"{name}_before") for name in columns}
    )
    return counts.filter(F.col("open_spans") > 0).select(SEGMENT, DEPTH, *MEASURES)


def depth_counts(
    milestones: DataFrame, rollups: Sequence[Rollup], by: Sequence[str] = ()
) -> DataFrame:
    """Count leads at every attempt number from ``extract_milestones`` output.

    The source facts must have one row per copy. ``by`` adds grouping columns within each segment.
    """
    keys = [SEGMENT, *by]
    # Aggregate all rows per lead (``at`` is null), and connects also per attempt number.
    lead_level = F.lit(None).cast("long")
    levels = F.when(
        F.col("is_connect") == 1, F.array(lead_level, F.col(DEPTH))
    ).otherwise(F.array(lead_level))
    per_lead = (
        expand_segments(milestones, rollups)
        .withColumn("at", F.explode(levels))
        .groupBy(*keys, "id_lead", "at")
        .agg(F.max(DEPTH).alias("depth"), first_connect().alias("first"))
    )
    spans = F.when(
        F.col("at").isNotNull(), F.array(_span("connected", F.col("at")))
    ).otherwise(_history_spans())
    return _count_spans(per_lead.select(*keys, "id_lead", F.inline(spans)), keys)


def depth_count_increments(
    milestones: DataFrame, rollups: Sequence[Rollup], period: str
) -> DataFrame:
    """Compute count increments by attempt number from per-period ``extract_milestones`` output.

    A lead's first connect keeps its original attempt number, even if another product of a rollup
    later connects at a lower one. The segment's total reach is unaffected.
    """
    expanded_df = expand_segments(milestones, rollups)
    prior_periods = (
        Window.partitionBy(SEGMENT, "id_lead")
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_period = (
        expanded_df.groupBy(SEGMENT, "id_lead", period)
        .agg(F.max(DEPTH).alias("depth"), first_connect().alias("first"))
        .withColumns(
            {
                "was": F.max("depth").over(prior_periods),
                "reached": F.min("first").over(prior_periods),
            }
        )
    )
    spans = F.array(
        _span("leads", F.when(F.col("was").isNull(), 1)),
        _span("dialled", F.coalesce(F.col("was") + 1, F.lit(1)), F.col("depth")),
        _span("first_connected", F.when(F.col("reached").isNull(), F.col("first"))),
    )
    connects = (
        expanded_df.filter(F.col("is_connect") == 1)
        .groupBy(SEGMENT, "id_lead", DEPTH)
        .agg(F.min(period).alias(period))
        .select(
            SEGMENT,
            period,
            "id_lead",
            F.inline(F.array(_span("connected", F.col(DEPTH)))),
        )
    )
    increments = per_period.select(SEGMENT, period, "id_lead", F.inline(spans))
    return _count_spans(increments.unionByName(connects), [SEGMENT, period])


def _span(measure: str, low: Column, high: Column | None = None) -> Column:
    """Build a struct counting a lead towards ``measure`` at attempts ``low`` through ``high``."""
    return F.struct(
        F.lit(MEASURES.index(measure)).alias("measure"),
        low.cast("long").alias("low"),
        (low if high is None else high).cast("long").alias("high"),
    )


def _history_spans() -> Column:
    """Build a lead's spans from its last attempt (``depth``) and first connect (``first``)."""
    return F.array(
        _span("leads", F.lit(1)),
        _span("dialled", F.lit(1), F.col("depth")),
        _span("first_connected", F.col("first")),
    )


def _measure_sums() -> list[Column]:
    return [
        sum_if(F.col("measure") == i, "weight").alias(name)
        for i, name in enumerate(MEASURES)
    ]


def _count_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count leads by attempt number, aggregating first so only distinct spans are exploded."""
    distinct_spans = (
        spans.filter(F.col("low") <= F.col("high"))
        .groupBy(*keys, "measure", "low", "high")
        .agg(F.count("id_lead").alias("weight"))
    )
    exploded_df = explode_range(distinct_spans, F.col("low"), F.col("high"), DEPTH)
    return exploded_df.groupBy(*keys, DEPTH).agg(*_measure_sums())


def age_counts(
    lead_days: DataFrame, rollups: Sequence[Rollup], by: Sequence[str] = ()
) -> DataFrame:
    """Count leads and ``attempts`` by age from ``aggregate_lead_days`` rows with an age column.

    The number of calendar days bounds the rows per lead, so a window partitioned by lead is safe.
    """
    age = F.col(AGE)
    is_connect = F.col("is_connect") == 1
    age_window = Window.partitionBy("id_lead", SEGMENT, *by).orderBy(
        age, F.desc("is_connect")
    )
    running_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = expand_segments(lead_days, rollups).withColumns(
        {
            "place": F.row_number().over(age_window),
            "previous_age": F.lag(age).over(age_window),
            "connect_age": F.min(F.when(is_connect, age)).over(running_window),
        }
    )
    has_lead = F.col("id_lead").isNotNull()
    is_new_lead = has_lead & (F.col("place") == 1)
    # Connects sort first, so a lead's first row at each age shows whether it connected at that age.
    is_new_age = is_new_lead | (has_lead & ~age.eqNullSafe(F.col("previous_age")))
    return ranked_df.groupBy(SEGMENT, *by, AGE).agg(
        F.sum(flag(is_new_age)).alias("dialled"),
        F.sum(flag(is_new_age & is_connect)).alias("connected"),
        F.sum(flag(is_new_age & (age == F.col("connect_age")))).alias(
            "first_connected"
        ),
        F.sum(flag(is_new_lead)).alias("leads"),
        F.sum(COPIES_COLUMN).alias("attempts"),
    )
