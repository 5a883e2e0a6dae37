"""Build the attempt fact table: each dial with its import, funnel, outcome and agent context.

The log can be processed in two modes. *Delivered* mode keeps duplicate rows and repeats an attempt
once for every user who converted its lead on or after the call; each copy gets its own attempt
number. The published curves and scores use this mode. *Unique* mode deduplicates to one row per dial.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import flag
from dialyield.operators import dimensions
from dialyield.operators.attempts import (
    ATTEMPT_ID,
    DIAL_ORDER,
    with_call_features,
    with_outcome_flags,
)
from dialyield.operators.skew import (
    HotKeySplit,
    explode_range,
    get_fan_out_partitions,
    is_small,
    skew_join,
)
from dialyield.settings import Scope
from dialyield.sources.scratch import materialize

FACT_COLUMNS = (
    "id_agent",
    "id_attempts_raw_data",
    "id_call",
    "id_campaign",
    "id_lead",
    "id_disposition",
    "route",
    "table_name",
    "ts_started",
    "ts_call_ended",
    "ts_wrap_ended",
    "call_datetime",
    "call_date",
    "call_hour",
    "handle_seconds",
    "planning_cluster",
    "cluster_original",
    "ts_imported",
    "n_tentativa",
    *dimensions.LEAD_ATTRIBUTES,
    "prospect_date",
    "is_alo",
    "is_opp",
    "is_connect",
    "email_norm",
    "sales_company",
)

# Row weight: the number of fact table rows that a row represents.
COPIES_COLUMN = "copies"

_PRODUCT_KEY = ["planning_cluster"]

# Broadcasting the agents avoids shuffling the full fact rows, which justifies relaxing the
# small-table threshold by this factor.
_AGENT_SIZE_DIVISOR = 2


def get_row_weight(facts: DataFrame) -> Column:
    """Return the row weight for aggregations: the copies column if present, otherwise 1."""
    return (
        F.col(COPIES_COLUMN)
        if COPIES_COLUMN in facts.columns
        else F.lit(1).cast("long")
    )


@dataclass(frozen=True)
class FactBuilder:
    """Enrich prepared attempts with only the context that a job needs.

    The attempts are shuffled once, by lead. Deduplication, the three joins on the lead and attempt
    numbering all reuse that partitioning. Copies are tracked in a weight column: aggregations can
    read ``rows`` directly, and ``build`` explodes it into one row per copy.
    """

    rows: DataFrame
    split: HotKeySplit
    scope: Scope
    unique: bool = False

    @classmethod
    def of(
        cls,
        attempts: DataFrame,
        scope: Scope,
        unique: bool = False,
        *,
        like: DataFrame | None = None,
        prefer: Sequence[str] = (),
    ) -> FactBuilder:
        """Create a builder from prepared attempts, in delivered or ``unique`` mode.

        ``like`` is a cheaper DataFrame with the same hot leads and agents, sampled in place of
        ``attempts``. Unique mode keeps the first row per dial, ordered by the ``prefer`` columns.
        """
        like = attempts if like is None else like
        agent_keys = ["id_agent"] if "id_agent" in like.columns else []
        split = HotKeySplit.plan(like, ["id_lead"], DIAL_ORDER, beside=agent_keys)
        if unique:
            rows = split.spread_distinct(attempts, _PRODUCT_KEY, prefer)
        else:
            rows = split.spread(
                count_deliveries(attempts) if split.has_pile else attempts
            )
        return cls(
            rows.withColumn(COPIES_COLUMN, get_row_weight(rows)), split, scope, unique
        )

    @classmethod
    def by_day(cls, attempts: DataFrame, scope: Scope) -> FactBuilder:
        """Create a builder from delivered attempts aggregated by lead, campaign and day.

        The date range then bounds each lead's row count. Timestamps and agents are dropped.
        """
        daily_attempts = aggregate_lead_days(attempts, "id_campaign", "call_date")
        return cls(daily_attempts, HotKeySplit(["id_lead"]), scope)

    def with_imports(self, mailing: DataFrame) -> FactBuilder:
        """Add ``ts_imported``: the lead's latest import into the campaign, even if after the call."""
        imports = dimensions.latest_import(mailing).select(
            "id_lead", F.col("id_campaign").alias("imported_into"), "ts_imported"
        )
        # An equality predicate would become a join key and trigger a second shuffle.
        same_campaign = F.col("id_campaign").between(
            F.col("imported_into"), F.col("imported_into")
        )
        rows = self.split.attach(self.rows, imports, same_campaign)
        return replace(self, rows=rows.drop("imported_into"))

    def with_context(self, funnel: DataFrame) -> FactBuilder:
        """Add the lead's five funnel attributes and ``prospect_date``."""
        context = dimensions.lead_context(funnel, self.scope)
        return replace(self, rows=self.split.attach(self.rows, context))

    def with_opportunities(self, funnel: DataFrame) -> FactBuilder:
        """Add ``is_opp``: whether any user first converted the lead on or after the call date.

        In delivered mode this multiplies the row weight, so it must be called before ``numbered``.
        """
        intervals = _build_converter_intervals(
            dimensions.first_opportunities(funnel, self.scope)
        )
        call_date = F.col("call_date")
        in_interval = (call_date <= F.col("until")) & F.coalesce(
            call_date > F.col("after"), F.lit(True)
        )
        rows = self.split.attach(self.rows, intervals, in_interval)
        rows = rows.withColumn("is_opp", flag(F.col("converters").isNotNull()))
        if not self.unique:
            rows = rows.withColumn(
                COPIES_COLUMN, F.col(COPIES_COLUMN) * F.coalesce("converters", F.lit(1))
            )
        return replace(self, rows=rows.drop("after", "until", "converters"))

    def numbered(self) -> FactBuilder:
        """Add ``n_tentativa`` (1-based attempt number per lead and product) and ``is_first_connect``.

        Attempts with a null lead ID are treated as a single lead.
        """
        is_connect = F.col("is_connect")
        running_totals = {
            "earlier_dials": F.col(COPIES_COLUMN),
            "earlier_connects": is_connect,
        }
        rows = self.split.sum_before(
            self.rows, running_totals, _PRODUCT_KEY
        ).withColumns(
            {
                "n_tentativa": F.col("earlier_dials") + 1,
                "is_first_connect": is_connect * flag(F.col("earlier_connects") == 0),
            }
        )
        return replace(self, rows=rows.drop(*running_totals))

    def with_previous(self, *columns: str) -> FactBuilder:
        """Add ``previous``: the start time and ``columns`` of the prior dial per lead and product."""
        dial_struct = F.struct(*DIAL_ORDER, *columns)
        return replace(
            self,
            rows=self.split.max_before(
                self.rows, {"previous": dial_struct}, _PRODUCT_KEY
            ),
        )

    def with_agents(self, directory: DataFrame) -> FactBuilder:
        """Join the agent directory. Call this last, as a large directory requires a shuffle join."""
        hot_agents = self.split.hot_beside
        rows = skew_join(
            self.rows, directory, ["id_agent"], hot=hot_agents, spread_by=[ATTEMPT_ID]
        )
        return replace(self, rows=rows)

    def build(self) -> DataFrame:
        """Return the numbered facts, exploded to one row per copy."""
        first_number = F.col("n_tentativa")
        last_number = first_number + F.col(COPIES_COLUMN) - 1
        if self.unique:
            rows = self.rows
        elif self.split.has_pile:
            rows = explode_range(
                self.rows,
                first_number,
                last_number,
                "n_tentativa",
                spread_by=[ATTEMPT_ID],
            )
        else:
            rows = self.rows.withColumn(
                "n_tentativa", F.explode(F.sequence(first_number, last_number))
            )
        return rows.drop(COPIES_COLUMN)


def build_attempt_facts(
    attempts: DataFrame,
    mailing: DataFrame,
    funnel: DataFrame,
    users: DataFrame,
    scope: Scope,
    unique: bool = False,
) -> DataFrame:
    """Build the full 30-column fact table from prepared attempts."""
    builder = FactBuilder.of(attempts, scope, unique)
    return complete_facts(builder, mailing, funnel, users).select(*FACT_COLUMNS)


def complete_facts(
    builder: FactBuilder, mailing: DataFrame, funnel: DataFrame, users: DataFrame
) -> DataFrame:
    """Run all enrichment steps on a new builder, preserving columns outside the fact schema."""
    scope = builder.scope
    enriched_builder = (
        builder.with_opportunities(funnel).numbered().with_imports(mailing)
    )
    facts = _with_agent_columns(enriched_builder.with_context(funnel), users).build()
    # Recomputing these columns is cheaper than carrying them through the shuffle and sort.
    facts = with_outcome_flags(with_call_features(facts, scope.time_zone), scope)
    return facts.withColumn("n_tentativa", F.col("n_tentativa").cast("int"))


def _with_agent_columns(builder: FactBuilder, users: DataFrame) -> FactBuilder:
    """Add the two agent columns, choosing the join strategy by their size, not that of ``users``."""
    directory = dimensions.build_agent_directory(users, builder.scope)
    agents = directory.select("id_agent", "email_norm", "sales_company")
    if not is_small(agents):
        agents = materialize(agents, "agents")
    if is_small(agents, _AGENT_SIZE_DIVISOR):
        return replace(
            builder, rows=builder.rows.join(F.broadcast(agents), "id_agent", "left")
        )
    return builder.with_agents(agents)


def count_deliveries(attempts: DataFrame) -> DataFrame:
    """Deduplicate to one row per dial, weighted by the number of times it was delivered."""
    other_columns = [
        name for name in attempts.columns if name not in (ATTEMPT_ID, COPIES_COLUMN)
    ]
    return attempts.groupBy(ATTEMPT_ID).agg(
        *(F.any_value(name).alias(name) for name in other_columns),
        F.sum(get_row_weight(attempts)).alias(COPIES_COLUMN),
    )


def aggregate_lead_days(facts: DataFrame, *day_keys: Column | str) -> DataFrame:
    """Aggregate to one weighted row per lead, product and ``day_keys``, partitioned by lead.

    ``is_connect`` indicates whether any attempt in the group connected.
    """
    daily_facts = facts.groupBy("id_lead", "planning_cluster", *day_keys).agg(
        F.sum(get_row_weight(facts)).alias(COPIES_COLUMN),
        F.max("is_connect").alias("is_connect"),
    )
    return daily_facts.repartition(get_fan_out_partitions(facts), "id_lead")


def _build_converter_intervals(opportunities: DataFrame) -> DataFrame:
    """Build disjoint (after, until] intervals per lead, counting converters from ``until`` onwards.

    An attempt matches at most one interval, so the join never fans out to one row per converter.
    """
    latest_first = Window.partitionBy("id_lead").orderBy(F.desc("until"))
    daily_counts = opportunities.groupBy(
        "id_lead", F.col("first_opp_date").alias("until")
    ).count()
    return daily_counts.select(
        "id_lead",
        F.lead("until").over(latest_first).alias("after"),
        "until",
        F.sum("count").over(latest_first).alias("converters"),
    )
