"""Join connects to subsequent opportunities, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.functions.calls import is_opportunity_event
from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.operators.skew import skew_join
from dialyield.sources.outputs import Outputs
from dialyield.streaming.history import (
    WEEK_COLUMN,
    HistoryTable,
    deduplicate_batch,
    get_weeks_in_range,
)

_CONNECT_COLUMNS = (ATTEMPT_ID, "id_lead", "id_agent", "call_date")
_OPPORTUNITY_COLUMNS = ("id_lead", "opp_date")


def union_connects_and_opportunities(
    attempts: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Union both streams so they share batch IDs. Connects have a null ``opp_date``."""
    connects = (
        attempts.filter(F.col("is_connect") == 1)
        .dropna(subset="id_lead")
        .select(*_CONNECT_COLUMNS)
    )
    opps = (
        funnel.filter(is_opportunity_event())
        .select("sk_lead", "step_date")
        .toDF(*_OPPORTUNITY_COLUMNS)
    )
    return connects.unionByName(opps.dropna(), allowMissingColumns=True)


def find_new_matches(
    outputs: Outputs, events: DataFrame, batch_id: int, within_days: int
) -> DataFrame:
    """Join a batch's new connects to all opportunities, and its new opportunities to prior connects."""
    connect_history, opp_history = (
        HistoryTable(outputs.path(name), WEEK_COLUMN)
        for name in ("connects", "opportunity_days")
    )
    is_connect = F.col("opp_date").isNull()
    new_connects = events.filter(is_connect).select(*_CONNECT_COLUMNS)
    new_connects = deduplicate_batch(
        new_connects, batch_id, connect_history, "call_date", _CONNECT_COLUMNS
    )
    new_opps = events.filter(~is_connect).select(*_OPPORTUNITY_COLUMNS)
    new_opps = deduplicate_batch(
        new_opps, batch_id, opp_history, "opp_date", _OPPORTUNITY_COLUMNS
    )

    opp_weeks = get_weeks_in_range(new_connects, "call_date", after=within_days)
    connect_weeks = get_weeks_in_range(new_opps, "opp_date", before=within_days)
    join_inputs = (
        (
            new_connects,
            new_opps.union(opp_history.before(batch_id, opp_weeks, new_opps)),
        ),
        (connect_history.before(batch_id, connect_weeks, new_connects), new_opps),
    )
    connect_matches, opp_matches = (
        skew_join(*pair, ["id_lead"], "inner", spread_by=[ATTEMPT_ID])
        for pair in join_inputs
    )
    lag_days = F.datediff("opp_date", "call_date")
    return (
        connect_matches.union(opp_matches)
        .filter(lag_days.between(0, within_days))
        .select(
            ATTEMPT_ID,
            "opp_date",
            "id_lead",
            "id_agent",
            "call_date",
            lag_days.alias("lag_days"),
        )
    )
