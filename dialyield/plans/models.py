"""Jobs that fit connect and conversion propensity models and estimate effects from the call log."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyield.functions.calls import is_auto_dial_with_lead
from dialyield.operators import dimensions, effects, propensity, skill, trials
from dialyield.operators.attempts import ATTEMPT_ID
from dialyield.plans.call_log import CallLog
from dialyield.settings import DEFAULTS, Settings
from dialyield.sources.inputs import Source
from dialyield.sources.outputs import Outputs
from dialyield.sources.scratch import frees_scratch, materialize


def _fit_and_save_model(
    path: str,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    ridge: float,
) -> PipelineModel:
    """Fit, save and reload a model so that scoring uses the persisted version."""
    propensity.fit(train_df, features, label_col, ridge).write().overwrite().save(path)
    return PipelineModel.load(path)


@frees_scratch
def connect_propensity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    score_from: date = date(2025, 12, 1),
    ridge: float = 20.0,
) -> DataFrame:
    """Train a connect propensity model on pre-dial features and score dials from ``score_from`` on."""
    call_log = CallLog(spark, source, settings)
    features = propensity.DIAL_FEATURES
    facts = (
        call_log.unique_facts(is_auto_dial_with_lead(call_log.scope))
        .numbered()
        .with_previous()
    )
    dials = propensity.with_dial_features(facts.with_context(call_log.funnel).build())
    dials = materialize(
        dials.select(ATTEMPT_ID, "call_date", "is_connect", *features), "dials"
    )
    is_train = F.col("call_date") < score_from
    path = Outputs(spark, output).path("connect_model")
    model = _fit_and_save_model(
        path, dials.filter(is_train), features, "is_connect", ridge
    )
    scoring_df = dials.filter(~is_train).drop("call_date")
    return propensity.score(model, scoring_df, features, "connect_probability")


@frees_scratch
def conversion_propensity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    score_from: date = date(2025, 12, 1),
    horizon_days: int = 14,
    ridge: float = 5.0,
) -> DataFrame:
    """Train a conversion propensity model on channel and funnel attributes and score newer leads.

    To avoid label leakage, training uses only leads whose horizon ended before ``score_from``.
    """
    call_log = CallLog(spark, source, settings)
    features = dimensions.LEAD_ATTRIBUTES
    leads = propensity.build_conversion_examples(
        dimensions.lead_context(call_log.funnel, call_log.scope),
        call_log.attempts(),
        dimensions.first_opportunities(call_log.funnel, call_log.scope),
        horizon_days,
    )
    leads = materialize(leads, "leads")
    first_call_date = F.col("first_call_date")
    train_df = leads.filter(F.date_add(first_call_date, horizon_days) < score_from)
    path = Outputs(spark, output).path("conversion_model")
    model = _fit_and_save_model(path, train_df, features, "converted", ridge)
    scoring_df = leads.filter(first_call_date >= score_from)
    return propensity.score(model, scoring_df, features, "conversion_probability")


def connect_decay_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a decay curve of connect probability by attempt number for each product and channel."""
    call_log = CallLog(spark, source, settings)
    facts = (
        call_log.unique_facts(is_auto_dial_with_lead(call_log.scope))
        .numbered()
        .with_context(call_log.funnel)
    )
    return effects.fit_connect_decay(facts.build())


@frees_scratch
def mix_adjusted_skill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    ridge: float = 10.0,
) -> DataFrame:
    """Estimate each analyst's conversion skill, adjusted for segment mix."""
    call_log = CallLog(spark, source, settings)
    connects = (
        call_log.unique_facts(F.col("is_connect") == 1)
        .with_opportunities(call_log.funnel)
        .with_context(call_log.funnel)
        .with_agents(call_log.agents())
    )
    return skill.estimate_mix_adjusted_skill(connects.rows, ridge)


@frees_scratch
def extra_attempt_effect(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    horizon_days: int = 21,
    pool_from: int = 32,
) -> DataFrame:
    """Estimate the causal effect of one more attempt on opportunities, by channel and attempt number.

    Attempt numbers from ``pool_from`` on are bucketed: the row for ``n`` covers ``[n, 2n)``.
    """
    call_log = CallLog(spark, source, settings)
    facts = (
        call_log.unique_facts(is_auto_dial_with_lead(call_log.scope))
        .numbered()
        .with_imports(call_log["mailing"])
        .with_context(call_log.funnel)
    )
    opportunities = dimensions.first_opportunities(call_log.funnel, call_log.scope)
    return effects.estimate_extra_attempt_effect(
        effects.redial_decisions(
            facts.build(),
            opportunities,
            horizon_days,
            pool_from,
            call_log.scope.time_zone,
        )
    )


@frees_scratch
def trial_attempt_effect(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    horizon_days: int = 21,
) -> DataFrame:
    """Compare dial volume and outcomes for each randomly assigned limit with the campaign's cap."""
    call_log = CallLog(spark, source, settings)
    entries = trials.get_trial_entries(
        call_log["redial_trial"], call_log["campaign_map"], call_log.scope
    )
    opportunities = dimensions.first_opportunities(call_log.funnel, call_log.scope)
    outcomes = trials.with_trial_outcomes(
        materialize(entries, "trial-entries"),
        call_log.attempts(),
        opportunities,
        horizon_days,
    )
    return trials.estimate_limit_effects(outcomes)
