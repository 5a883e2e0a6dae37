"""Tests for exhaustion curves against hand-calculated values."""

import re
from collections import defaultdict
from datetime import date

import pytest
from dialyield.operators.bucket_counts import (
    depth_runs,
    extract_milestones,
    observed_depth_counts,
)
from dialyield.operators.facts import aggregate_lead_days
from dialyield.settings import CurveRules, Rollup
from dialyield.sources.inputs import literal_table
from dialyield.sources.scratch import materialize
from tests.support import session_settings, to_sorted_tuples

NUMBERED_SCHEMA = (
    "planning_cluster string, id_lead long, n_tentativa int, is_connect int"
)
AGED_SCHEMA = "planning_cluster string, id_lead long, call_date date, ts_imported timestamp, is_connect int"
COUNTS_SCHEMA = (
    "planning_cluster string, n_tentativa int, dialled long, connected long, first_connected long, "
    "leads long"
)
METRIC_COLUMNS = (
    "novas_conexoes_unicas",
    "P2C_marginal_pct",
    "P2C_acumulado_pct",
    "pool_prospect_pct",
    "eficiencia_relativa",
    "score_p2c",
    "ganho_reach",
)
SINGLE_SEGMENT_RULES = CurveRules(rollups=())


def test_depth_runs_scale_with_dials_not_copy_count(spark):
    copies = 10**8
    facts = [
        ("A", 1, 1, 0, copies),
        ("A", 1, copies + 1, 1, copies),
        ("B", 1, 1, 1, copies + 5),
    ]
    milestones_df = extract_milestones(
        literal_table(spark, facts, f"{NUMBERED_SCHEMA}, copies long")
    )
    runs_df = depth_runs(milestones_df, [Rollup("All")]).filter(
        "planning_cluster = 'All'"
    )
    assert to_sorted_tuples(
        runs_df, "n_tentativa", "dialled", "connected", "first_connected"
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (copies + 5, 1, 1, 0),
        (copies + 6, 1, 1, 0),
        (2 * copies, 1, 1, 0),
    ]


def test_observed_counts_handle_long_histories_with_gaps_across_products(spark):
    facts = [
        (product, lead, attempt, int(attempt % 9 == 0 and attempt > 30 * step))
        for product, start in (("A", 1), ("B", 63))
        for lead, step in ((1, 1), (2, 1), (3, 4), (None, 7))
        for attempt in range(start, 200 if lead else 260, step)
    ]
    histories = defaultdict(dict)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for product, lead, attempt, is_connect in facts:
        for history in (histories[product, lead], histories["All", lead]):
            history[attempt] = max(is_connect, history.get(attempt, 0))
    for (segment, lead), history in histories.items():
        first_connect = min(
            (attempt for attempt in history if history[attempt]), default=None
        )
        for attempt, is_connect in history.items():
            for i, increment in enumerate(
                (1, is_connect, attempt == first_connect, attempt == min(history))
            ):
                expected[segment, attempt][i] += increment * (lead is not None)

    counts_df = observed_depth_counts(
        literal_table(spark, facts * 2, NUMBERED_SCHEMA), [Rollup("All")]
    )

    assert to_sorted_tuples(counts_df) == sorted(
        (*key, *sums) for key, sums in expected.items()
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda facts_df: observed_depth_counts(facts_df, [Rollup("All")]),
        lambda facts_df: aggregate_lead_days(facts_df, "n_tentativa"),
    ],
    ids=["depth", "age"],
)
def test_partition_count_scales_with_input_before_segment_fan_out(spark, capsys, step):
    def get_partition_count(num_rows):
        facts_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "'A' AS planning_cluster",
            "xxhash64(id) AS id_lead",
            "1 AS n_tentativa",
            "0 AS is_connect",
        )
        step(materialize(facts_df, "facts")).explain()
        partition_counts = re.findall(
            r"\(id_lead\S+ .*?(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
        )
        assert len(partition_counts) == 1
        return int(partition_counts[0])

    with session_settings(spark, {"spark.dialyield.fanOutTaskBytes": "4096"}):
        assert get_partition_count(100_000) >= 8 * get_partition_count(10_000)
