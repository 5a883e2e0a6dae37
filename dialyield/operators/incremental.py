"""Compute the upserts that an incremental load makes to a stored table of unique attempt facts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.operators.facts import FACT_COLUMNS, FactBuilder, complete_facts
from dialyield.settings import Scope
from dialyield.sources.keyed_table import KeyedTable
from dialyield.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Maximum number of 64-bit words in the broadcast bitmap of leads affected by a load.
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class IncrementalLoad:
    """Prepared attempts, imports and funnel events that arrived in a given period."""

    attempts: DataFrame
    mailing: DataFrame
    funnel: DataFrame


def compute_fact_changes(
    table: KeyedTable,
    load: IncrementalLoad,
    history: IncrementalLoad,
    users: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Return the facts that ``load`` inserts or updates, with their ``change_kind``.

    ``history`` is all data received so far, including ``load``; its attempts are not read. A fact
    depends only on rows of its own lead, so only the leads in the load are rebuilt, from their
    stored and new dials. Only their buckets of ``table`` are read, and other leads' rows are
    filtered out at the scan. This is idempotent: an already merged load produces no changes.
    """
    affected_leads = (
        load.attempts.select("id_lead")
        .union(load.mailing.select("id_lead").dropna())
        .union(load.funnel.select("sk_lead").dropna())
    )
    affected_leads = materialize(affected_leads.distinct(), "touched-leads")
    word_index, bit_mask = _get_bitmap_position("id_lead")
    bitmap = F.broadcast(
        affected_leads.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )

    def filter_affected(df: DataFrame, lead_column: str = "id_lead") -> DataFrame:
        word_index, bit_mask = _get_bitmap_position(lead_column)
        return df.join(
            bitmap,
            (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
            "left_semi",
        )

    in_buckets = F.col(table.buckets.name).isin(table.buckets.holding(affected_leads))
    stored_facts = table.read(only=lambda df: filter_affected(df.filter(in_buckets)))
    stored_facts = materialize(stored_facts, "touched-facts")
    mailing = filter_affected(history.mailing)
    funnel = filter_affected(history.funnel, "sk_lead")

    dial_columns = [name for name in FACT_COLUMNS if name in load.attempts.columns]
    context = F.struct(*(name for name in FACT_COLUMNS if name not in dial_columns))
    # Carry each stored dial's old context through the rebuild to detect changes without a join.
    stored_dials = stored_facts.select(
        *dial_columns, F.lit(False).alias("is_new"), context.alias("old_context")
    )
    new_dials = load.attempts.select(*dial_columns, F.lit(True).alias("is_new"))
    dials = stored_dials.unionByName(new_dials, allowMissingColumns=True)
    builder = FactBuilder.of(dials, scope, unique=True, prefer=["is_new"])
    rebuilt_facts = complete_facts(builder, mailing, funnel, users)
    changed_facts = rebuilt_facts.filter(
        F.col("is_new") | ~context.eqNullSafe(F.col("old_context"))
    )
    change_kind = F.when(F.col("is_new"), INSERTED).otherwise(UPDATED)
    return changed_facts.select(*FACT_COLUMNS, change_kind.alias("change_kind"))


def _get_bitmap_position(lead_column: str) -> tuple[Column, Column]:
    """Hash a lead ID, which may be null, to its bitmap word index and bit mask.

    A hash collision only causes an extra lead to be rebuilt.
    """
    lead_hash = F.xxhash64(lead_column)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(lead_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(lead_hash, 6), _BITMAP_WORDS), bit_mask
