"""Entry point for the four-stage pipeline, which can be restarted at any point."""

import logging
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dialyield.operators import curves, elasticity, tiers
from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.plans.call_log import CallLog
from dialyield.plans.preparation import (
    FACT_FOLDERS,
    FACT_SOURCES,
    build_facts,
    facts_recipe,
)
from dialyield.plans.staffing import allocate_default_seats
from dialyield.settings import DEFAULTS, Settings
from dialyield.sources.inputs import Source, literal_table
from dialyield.sources.outputs import Outputs

logger = logging.getLogger(__name__)

LAST_STAGE = 4

_SHEET_TABLES = ("segment_sheet", "analyst_score_sheet", "analyst_rate_sheet")


class _Step(NamedTuple):
    stage: int
    table: str
    # Cache key: the input files and settings the table depends on, directly or transitively.
    recipe: object
    build: Callable[[], DataFrame]
    partition_by: tuple[str, ...] = ()


def _steps(call_log: CallLog, read_table: Callable[[str], DataFrame]) -> list[_Step]:
    curve_settings = call_log.settings.curves
    clustering = call_log.settings.clustering
    staffing = call_log.settings.staffing
    facts_cache_key = facts_recipe(call_log)
    segment_fingerprint, score_fingerprint, rate_fingerprint = map(
        call_log.fingerprint, _SHEET_TABLES
    )

    def build_matrix() -> DataFrame:
        attempts = read_table("attempt_facts").select(
            ATTEMPT_ID,
            "n_tentativa",
            "id_lead",
            "is_connect",
            "is_opp",
            "planning_cluster_obt",
            "email_norm",
        )
        return elasticity.elasticity_matrix(
            tiers.label_attempts(
                attempts, read_table("segment_tiers"), call_log["analyst_rate_sheet"]
            )
        )

    return [
        _Step(
            1,
            "attempt_facts",
            facts_cache_key,
            lambda: build_facts(call_log),
            FACT_FOLDERS,
        ),
        _Step(
            2,
            "depth_curve",
            (facts_cache_key, curve_settings),
            lambda: curves.whole_history_depth_curve(
                read_table("attempt_facts"), call_log.scope, curve_settings
            ),
        ),
        _Step(
            2,
            "age_curve",
            (facts_cache_key, curve_settings),
            lambda: curves.age_curve(
                read_table("attempt_facts"), call_log.scope, curve_settings
            ),
        ),
        _Step(
            3,
            "segment_tiers",
            (segment_fingerprint, clustering),
            lambda: tiers.segment_tiers(call_log["segment_sheet"], clustering),
        ),
        _Step(
            3,
            "analyst_quadrants",
            (score_fingerprint, clustering),
            lambda: tiers.analyst_quadrants(
                call_log["analyst_score_sheet"], clustering
            ),
        ),
        _Step(
            3,
            "elasticity_matrix",
            (facts_cache_key, segment_fingerprint, clustering, rate_fingerprint),
            build_matrix,
        ),
        _Step(
            4,
            "analyst_allocation",
            (rate_fingerprint, staffing),
            lambda: allocate_default_seats(call_log["analyst_rate_sheet"], staffing),
        ),
    ]


def _materialize_stages(
    call_log: CallLog,
    outputs: Outputs,
    read_table: Callable[[str], DataFrame],
    last_stage: int,
) -> list[tuple[_Step, bool]]:
    """Materialize each step through ``last_stage`` and return ``(step, reused)`` pairs."""
    call_log.check(*FACT_SOURCES, *_SHEET_TABLES)
    completed_steps = []
    for step in _steps(call_log, read_table):
        if step.stage <= last_stage:
            reused = outputs.keep_or_build(
                step.table, step.recipe, step.build, step.partition_by
            )
            logger.info(
                "Stage %d: %s %s",
                step.stage,
                "kept" if reused else "stored",
                step.table,
            )
            completed_steps.append((step, reused))
    return completed_steps


def run_stages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    last_stage: int = LAST_STAGE,
) -> DataFrame:
    """Run the stages in order and write their seven tables, reusing any that are up to date.

    A table is reused if it was fully written and the input files and settings it depends on are
    unchanged. For example, correcting the rate sheet does not rebuild the facts or curves. Returns
    one row per table, with its stored row count and whether it was reused.
    """
    call_log = CallLog(spark, source, settings)
    outputs = Outputs(spark, output)
    read_table = cache(outputs.read)
    report = [
        (step.table, step.stage, read_table(step.table).count(), reused)
        for step, reused in _materialize_stages(
            call_log, outputs, read_table, last_stage
        )
    ]
    return literal_table(
        spark, report, "output_name string, stage int, row_count bigint, reused boolean"
    )


def full_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stop_after: int = 2,
) -> DataFrame:
    """Run the pipeline through stage ``stop_after``, then restart it and run to completion.

    This exercises restart recovery. Returns the report from the second run.
    """
    outputs = Outputs(spark, output)
    _materialize_stages(
        CallLog(spark, source, settings), outputs, cache(outputs.read), stop_after
    )
    return run_stages(spark, source, outputs.folder, settings)
