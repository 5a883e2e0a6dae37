"""Match each attempt to the latest import as of its start time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import (
    DAY_SECONDS,
    MICROS,
    local_date,
    local_instant,
    micros_between,
)
from dialyield.functions.numeric import sum_if
from dialyield.operators.attempts import ATTEMPT_ID, DIAL_ORDER, campaigns_in_scope
from dialyield.operators.skew import HotKeySplit, exact_median, skew_join
from dialyield.settings import Scope
from dialyield.sources.scratch import materialize

_LEAD_CAMPAIGN_KEY = ["id_lead", "id_campaign"]


def _build_import_timeline(attempts: DataFrame, mailing: DataFrame) -> DataFrame:
    """Union distinct imports and dials, forward-filling ``ts_imported`` per lead and campaign.

    This implements an as-of join without joining rows. Imports have a null attempt ID, so they
    sort before a dial with the same timestamp.
    """
    imports = mailing.select(
        *_LEAD_CAMPAIGN_KEY, F.col("ts_imported").alias("ts_started")
    ).dropna()
    events = attempts.unionByName(imports, allowMissingColumns=True)
    split = HotKeySplit.plan(events, _LEAD_CAMPAIGN_KEY, DIAL_ORDER)
    import_ts = F.when(F.col(ATTEMPT_ID).isNull(), F.col("ts_started"))
    events = split.max_before(split.spread_distinct(events), {"ts_imported": import_ts})
    return events.withColumn("ts_imported", F.coalesce(import_ts, "ts_imported"))


def with_latest_import(attempts: DataFrame, mailing: DataFrame) -> DataFrame:
    """Deduplicate dials and add ``ts_imported``: the latest import at or before the dial's start."""
    dials = _build_import_timeline(attempts, mailing).filter(
        F.col(ATTEMPT_ID).isNotNull()
    )
    return dials.select(*attempts.columns, "ts_imported")


def compute_first_dial_waits(
    attempts: DataFrame, mailing: DataFrame, catalog: DataFrame, scope: Scope
) -> DataFrame:
    """Compute import counts and time-to-first-dial metrics per campaign and import date.

    A dial counts towards an import only if it precedes the lead's next import into the campaign.
    """
    start_ts = local_instant(scope.attempts_since, scope.time_zone)
    recent_imports = mailing.select(*_LEAD_CAMPAIGN_KEY, "ts_imported").filter(
        F.col("ts_imported") >= start_ts
    )
    campaigns = campaigns_in_scope(catalog, scope).select("id_campaign")
    imports = (
        _build_import_timeline(
            attempts, skew_join(recent_imports, campaigns, ["id_campaign"], "left_semi")
        )
        .dropna(subset="ts_imported")
        .groupBy(*_LEAD_CAMPAIGN_KEY, "ts_imported")
        .agg(
            F.min(F.when(F.col(ATTEMPT_ID).isNotNull(), F.col("ts_started"))).alias(
                "dialled"
            )
        )
    )
    group_keys = ["id_campaign", "import_date"]
    wait_counts = imports.groupBy(
        "id_campaign",
        local_date("ts_imported", scope.time_zone).alias("import_date"),
        F.floor(micros_between("ts_imported", "dialled") / MICROS).alias("wait"),
    ).count()
    wait_counts = materialize(wait_counts, "waits")
    totals = wait_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("imports"),
        sum_if(F.col("wait").isNull(), "count").alias("undialled"),
        sum_if(F.col("wait") < DAY_SECONDS, "count").alias("dialled_in_24h"),
    )
    medians = exact_median(wait_counts, group_keys, "wait", "count")
    return totals.join(
        medians.withColumnRenamed("median", "median_wait_seconds"), group_keys, "left"
    )
