"""Assign performance tiers to funnel segments and quadrants to analysts.

Both are k-means clusters of a single score, labelled from best to worst. Quadrants are not
quartiles, so their sizes can differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.functions.numeric import is_finite
from dialyield.operators.clustering import Cuts, fit_cuts, group_rank
from dialyield.operators.skew import skew_join
from dialyield.settings import Clustering
from dialyield.validation import require_columns

FUNNEL_SEGMENT = "planning_cluster_obt"
TIER = "nome_grupo"
HISTORIC_QUADRANT = "quadrante_historico_90d"
RECENT_QUADRANT = "quadrante_recente_30d"
INACTIVE = "Inactive"

# Cluster label templates.
_TIER_LABEL = "{rank}. TIER {rank} ({level})"
_QUADRANT_LABEL = "{rank}. Q{rank} ({level})"


def segment_tiers(scores: DataFrame, clustering: Clustering) -> DataFrame:
    """Cluster segments by ``score_ponderado`` and add the tier label as ``nome_grupo``."""
    require_columns(scores, ["score_ponderado"], "The segment scores")
    score = F.col("score_ponderado")
    cuts = fit_cuts(_select_fit_input(scores, "score_ponderado"), clustering)
    if not cuts:
        raise ValueError(
            f"Tiering needs at least {clustering.groups} segments, one per group"
        )
    return scores.withColumn(
        TIER, _label_score(score, cuts["score_ponderado"], _TIER_LABEL, clustering)
    )


def analyst_quadrants(scores: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each analyst's 90-day and 30-day quadrants, clustering the two scores separately.

    The 30-day quadrant is ``Inactive`` for analysts with no recent connects or no recent score. If
    there are fewer active analysts than clusters, it is ``Inactive`` for all analysts.
    """
    historic_col = "score_ponderado_90d"
    recent_col = "score_ponderado_30d"
    require_columns(
        scores, [historic_col, recent_col, "vol_conectadas_30d"], "The analyst scores"
    )
    is_active = (F.col("vol_conectadas_30d") > 0) & F.col(recent_col).isNotNull()
    fit_input = _select_fit_input(scores, historic_col).union(
        _select_fit_input(scores.filter(is_active), recent_col)
    )
    labels = {
        score_col: _label_score(F.col(score_col), cuts, _QUADRANT_LABEL, clustering)
        for score_col, cuts in fit_cuts(fit_input, clustering).items()
    }
    if historic_col not in labels:
        raise ValueError(
            f"Quadrants need at least {clustering.groups} analysts, one per group"
        )
    return scores.withColumns(
        {
            HISTORIC_QUADRANT: labels[historic_col],
            RECENT_QUADRANT: F.when(
                is_active, labels.get(recent_col, INACTIVE)
            ).otherwise(INACTIVE),
        }
    )


def fit_weekly_quadrants(scorecards: DataFrame, clustering: Clustering) -> DataFrame:
    """Refit the 90-day quadrants for each ``as_of`` date and add the previous week's quadrant.

    The quadrant is null on dates with fewer analysts than clusters.
    """
    score = F.col("score_ponderado_90d")
    as_of = F.col("as_of")
    cuts_by_date = fit_cuts(
        scorecards.select(as_of.alias("fit"), score.alias("score")), clustering
    )
    label_exprs = [
        F.when(as_of == day, _label_score(score, cuts, _QUADRANT_LABEL, clustering))
        for day, cuts in cuts_by_date.items()
    ]
    quadrant = F.coalesce(*label_exprs, F.lit(None).cast("string"))
    analyst_window = Window.partitionBy("email").orderBy(as_of)
    is_consecutive_week = F.datediff(as_of, F.lag(as_of).over(analyst_window)) == 7
    return scorecards.select(
        as_of, "email", score, quadrant.alias("quadrant")
    ).withColumn(
        "previous_quadrant",
        F.when(is_consecutive_week, F.lag("quadrant").over(analyst_window)),
    )


def sweep_group_counts(
    df: DataFrame, score_col: str, group_counts: Sequence[int], clustering: Clustering
) -> DataFrame:
    """Cluster the finite values of ``score_col`` for each k and return per-cluster statistics."""
    scores = _select_fit_input(df.filter(is_finite(score_col)), score_col)
    score = F.col("score")
    cuts_by_k = fit_cuts(scores, clustering, group_counts).get(score_col, {})
    valid_counts = [k for k, cuts in cuts_by_k.items() if len(cuts) == k - 1]
    memberships = [
        F.struct(
            F.lit(k).alias("k"),
            group_rank(score, cuts_by_k.get(k, [])).alias("group_rank"),
        )
        for k in group_counts
    ]
    return (
        scores.select(score, F.inline(F.array(*memberships)))
        .filter(F.col("k").isin(valid_counts))
        .groupBy("k", "group_rank")
        .agg(
            F.count("*").alias("analysts"),
            F.min(score).alias("low_score"),
            F.max(score).alias("high_score"),
            F.avg(score).alias("mean_score"),
            (F.var_pop(score) * F.count("*")).alias("squared_error"),
        )
    )


def label_attempts(
    facts: DataFrame, tiers: DataFrame, quadrants: DataFrame
) -> DataFrame:
    """Add the segment tier and analyst quadrants to each fact row, or null where unmatched."""
    return with_quadrants(with_tiers(facts, tiers), quadrants)


def with_quadrants(df: DataFrame, analysts: DataFrame) -> DataFrame:
    """Add both quadrant columns by joining ``email_norm`` to the analyst's ``email``."""
    quadrants = analysts.select(
        F.col("email").alias("email_norm"), HISTORIC_QUADRANT, RECENT_QUADRANT
    )
    return skew_join(df, quadrants, ["email_norm"])


def with_tiers(facts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the tier to each fact row by joining on funnel segment."""
    return skew_join(facts, tiers.select(FUNNEL_SEGMENT, TIER), [FUNNEL_SEGMENT])


def _select_fit_input(df: DataFrame, score_col: str) -> DataFrame:
    return df.select(
        F.lit(score_col).alias("fit"), F.col(score_col).cast("double").alias("score")
    )


def _label_score(
    score: Column, cuts: dict[int, Cuts], template: str, clustering: Clustering
) -> Column:
    if clustering.groups > len(clustering.levels):
        raise ValueError(
            f"{clustering.groups} groups need as many level names, not {len(clustering.levels)}"
        )
    labels = [
        template.format(rank=i, level=level)
        for i, level in enumerate(clustering.levels, 1)
    ]
    return F.element_at(F.lit(labels), group_rank(score, cuts[clustering.groups]))
