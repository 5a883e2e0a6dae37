"""Secret scanning that links related credential parts, using only Spark SQL functions.

A usable credential has several parts: an identifier, a secret and an endpoint. Strong patterns are
suspicious on their own and are always reported. Weak patterns, such as a short password, username
or URL, are common in ordinary text and are reported only near a complementary part. Weak matches
are interval-joined to the other parts in the same scope (a paragraph or ``[section]``).

Matching is a single narrow transformation that emits only lengths, so it shuffles no secret text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyield.llm.grouping import select_id_and_text, row_key
from dialyield.sources.scratch import frees_scratch, materialize


@dataclass(frozen=True)
class Rule:
    """Detection rule for one credential part. A span covers the full match of ``pattern``."""

    kind: str
    role: str  # identifier, secret or endpoint
    pattern: str
    weak: bool = False
    value_group: int = 0  # capture group for the value; must be at the end of the match
    min_value: int = 1  # minimum value length; matches with shorter values are dropped


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"

RULES = (
    Rule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        value_group=2,
        min_value=12,
    ),
    Rule("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", "secret", r"[0-9a-f]{16,}"),
    Rule(
        "short_secret",
        "secret",
        rf"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|key){_ASSIGNMENT}([^\s"',;]+)""",
        weak=True,
        value_group=1,
        min_value=4,
    ),
    Rule(
        "opaque_key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{24})"
        r"(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++={0,2}",
        weak=True,
    ),
    Rule(
        "url_password",
        "secret",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        weak=True,
        value_group=1,
    ),
    Rule(
        "account",
        "identifier",
        rf"""(?i)(?:user(?:name)?|login|account|(?:client|key|app)_?id){_ASSIGNMENT}([^\s"',;]+)""",
        weak=True,
        value_group=1,
        min_value=2,
    ),
    Rule(
        "endpoint",
        "endpoint",
        r"(?i)(?:://(?:[^\s/@]++@)?|"
        rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z:]{{1,32}}//))([a-z0-9][a-z0-9.:-]++)",
        weak=True,
        value_group=1,
    ),
)

# Roles that confirm a weak match. A username and a URL without a secret are not a credential.
COMPLEMENTS = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret",),
    "endpoint": ("secret",),
}

# Scope delimiter: a blank line or a [section] header.
_SCOPE_BREAK = Rule("break", "break", r"\n[ \t\r]*+(?:\n|(?=\[[^\]\n]{1,80}\]))")


def scan_secrets(
    docs: DataFrame, reach: int = 200, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    Each span has ``start`` and ``end`` code point offsets (end exclusive), its rule's ``kind``,
    ``role`` and ``weak`` fields, the value's offset ``value_start``, and a ``linked`` flag that is
    true if the same scope has a complementary part within ``reach`` code points. Weak spans are
    reported only if they are linked and don't overlap a strong span. Spans are sorted by start,
    then by rule. Each rule produces leftmost, non-overlapping matches.

    Null or empty text produces no spans. Rows with a null or duplicate ``doc_id`` are scanned
    normally, and each produces an output row. Other columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    texts = select_id_and_text(docs).withColumn("doc", row_key())
    doc_spans = _spans_by_document(texts, reach, rules)
    empty_spans = F.array().cast(doc_spans.schema["spans"].dataType)
    return texts.join(doc_spans, "doc", "left").select(
        "doc_id", F.coalesce("spans", empty_spans).alias("spans")
    )


@frees_scratch
def _spans_by_document(
    texts: DataFrame, reach: int, rules: Sequence[Rule]
) -> DataFrame:
    parts = materialize(
        _assign_scopes(_matches(texts, [*rules, _SCOPE_BREAK])), "credential-parts"
    )
    span = F.struct(
        "start", "rule", "end", "kind", "role", "weak", "value_start", "linked"
    )
    findings = _join_complements(parts, reach).filter(F.col("linked") | ~F.col("weak"))
    return findings.groupBy("doc").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its value and the gap since the previous match."""
    pattern = F.lit(rule.pattern)
    substrings = {
        "gap": F.split("text", pattern),
        "size": F.regexp_extract_all("text", pattern, 0),
        "value": F.regexp_extract_all("text", pattern, rule.value_group),
    }
    lengths = (
        F.transform(column, F.length).alias(name) for name, column in substrings.items()
    )
    return F.when(F.col("text").rlike(rule.pattern), F.arrays_zip(*lengths))


def _matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match. Spark exposes no match offsets, so they come from running sums."""

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in rules])[F.col("rule")].alias(
            field
        )

    by_rule = texts.select(
        "doc", F.posexplode(F.array(*map(_match_lengths, rules))).alias("rule", "all")
    )
    # Identical rows are deduplicated before the shuffle and then treated as one document.
    deduped_df = by_rule.filter(F.col("all").isNotNull()).distinct().repartition("doc")
    matches = deduped_df.select(
        "doc", "rule", F.posexplode("all").alias("number", "match")
    )
    running_window = Window.partitionBy("doc", "rule").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(running_window)
    return (
        matches.withColumn("end", end)
        .filter(F.col("match.value") >= get_rule_field("min_value"))
        .select(
            "doc",
            "rule",
            "end",
            *map(get_rule_field, ("kind", "role", "weak")),
            (F.col("end") - F.col("match.size")).alias("start"),
            (F.col("end") - F.col("match.value")).alias("value_start"),
        )
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """Assign scope ids and drop weak matches that overlap a strong match."""
    asc_window = Window.partitionBy("doc").orderBy("value_start", "weak", "rule")
    desc_window = Window.partitionBy("doc").orderBy(
        F.desc("value_start"), "weak", "rule"
    )
    is_break = F.col("role") == _SCOPE_BREAK.role
    is_strong = ~F.col("weak") & ~is_break
    overlaps_prev = F.max(F.when(is_strong, F.col("end"))).over(asc_window) > F.col(
        "value_start"
    )
    overlaps_next = F.min(F.when(is_strong, F.col("value_start"))).over(
        desc_window
    ) < F.col("end")
    flagged_df = matches.withColumns(
        {
            "scope": F.count_if(is_break).over(asc_window),
            "restates": F.col("weak")
            & F.coalesce(overlaps_prev | overlaps_next, F.lit(False)),
        }
    )
    return flagged_df.filter(~is_break & ~F.col("restates")).drop("restates")


def _join_complements(parts: DataFrame, reach: int) -> DataFrame:
    """Interval-join each part to its complementary parts, using an equi-join on position bins.

    Each part's interval is padded by ``reach`` on both sides. Padded intervals are longer than a
    bin, so each covers a prefix or suffix of any bin it overlaps. They can therefore be aggregated
    to two bounds, giving at most one join match per bin regardless of match density.
    """

    def explode_bins(low: str, high: str) -> Column:
        return F.explode(
            F.sequence(F.floor(F.col(low) / reach), F.floor(F.col(high) / reach))
        )

    complement_map = F.create_map(
        *(
            column
            for role in COMPLEMENTS
            for column in (
                F.lit(role),
                F.lit([r for r, roles in COMPLEMENTS.items() if role in roles]),
            )
        )
    )
    intervals = parts.select(
        "doc",
        "scope",
        F.explode(complement_map[F.col("role")]).alias("role"),
        (F.col("start") - reach).alias("low"),
        (F.col("end") + reach).alias("high"),
    ).withColumn("bin", explode_bins("low", "high"))
    covers_bin_start = F.col("low") <= F.col("bin") * reach
    bin_coverage = intervals.groupBy("doc", "scope", "role", "bin").agg(
        F.max(F.when(covers_bin_start, F.col("high"))).alias("covered_to"),
        F.min(F.when(~covers_bin_start, F.col("low"))).alias("covered_from"),
    )
    in_range = (F.col("start") <= F.col("covered_to")) | (
        F.col("end") >= F.col("covered_from")
    )
    binned_df = parts.withColumn("bin", explode_bins("start", "end"))
    joined_df = binned_df.join(bin_coverage, ["doc", "scope", "role", "bin"], "left")
    return joined_df.groupBy(*parts.columns).agg(
        (F.count_if(in_range) > 0).alias("linked")
    )
