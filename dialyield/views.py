"""Expose the main results as temporary views for Spark SQL users."""

from pyspark.sql import SparkSession

from dialyield.operators import curves, dimensions
from dialyield.operators.attempts import campaigns_in_scope
from dialyield.operators.bucket_counts import AGE, DEPTH, SEGMENT
from dialyield.plans.call_log import CallLog
from dialyield.plans.preparation import attempt_facts
from dialyield.settings import DEFAULTS, Settings
from dialyield.sources.inputs import Source


def register_views(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> list[str]:
    """Register the dimensions, facts and both curves as temporary views and return their names.

    The fact table is materialized first, so querying the views doesn't recompute it.
    """
    call_log = CallLog(spark, source, settings)
    facts = attempt_facts(spark, source, output, settings)
    views = {
        "campaigns_in_scope": campaigns_in_scope(
            call_log["campaign_map"], call_log.scope
        ),
        "agent_directory": call_log.agents(),
        "user_keys_by_email": dimensions.user_keys_by_email(call_log["dim_user"]),
        "latest_import": dimensions.latest_import(call_log["mailing"]),
        "attempt_facts": facts,
        "depth_curve": curves.depth_curve(facts, call_log.scope, settings.curves).sort(
            SEGMENT, DEPTH
        ),
        "age_curve": curves.age_curve(facts, call_log.scope, settings.curves).sort(
            SEGMENT, AGE
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
