"""Business parameters for the jobs. Defaults are the values currently in use."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Scope:
    """Filters and code mappings for dial attempts and funnel events."""

    time_zone: str = "America/Sao_Paulo"
    attempts_since: date = date(2025, 10, 1)
    funnel_since: date = date(2025, 1, 1)
    # Campaign IDs to include; None includes every campaign in the catalogue.
    campaigns: tuple[int, ...] | None = None
    # Dialer disposition codes for answered calls and right-party contacts, respectively.
    answered_codes: tuple[int, ...] = (137, 141, 142, 144, 626, 627, 628)
    connect_codes: tuple[int, ...] = (2,)
    manual_product: str = "Manual"
    sales_company: str = "Partner_BPO_1"


@dataclass(frozen=True)
class Rollup:
    """A curve segment that aggregates several products, or all of them if ``products`` is empty."""

    name: str
    products: tuple[str, ...] = ()


@dataclass(frozen=True)
class CurveRules:
    """Segmentation, benchmark and cutoff rules for the exhaustion curves."""

    rollups: tuple[Rollup, ...] = (
        Rollup(
            "Consolidated_Core", ("Core_Product_A", "Core_Product_B", "Core_Product_C")
        ),
        Rollup("Consolidated_All"),
    )
    # Minimum lead count (depth curve) or pool share (age curve) for a bucket to be the benchmark.
    min_leads: int = 100
    min_pool_pct: float = 10
    ease_off_below: float = 75
    stop_below: float = 50
    # Fallback cutoffs for segments whose score never falls below the threshold.
    depth_fallback: int = 21
    age_fallback: int = 16


@dataclass(frozen=True)
class Clustering:
    """K-means parameters for fitting tiers and quadrants."""

    groups: int = 4
    starts: int = 10
    seed: int = 42
    # Cluster labels, ordered from best to worst.
    levels: tuple[str, ...] = (
        "HIGH_PERFORMANCE",
        "MEDIUM_PERFORMANCE",
        "LOW_PERFORMANCE",
        "VERY_LOW_PERFORMANCE",
    )

    def __post_init__(self) -> None:
        if self.groups < 1 or self.starts < 1:
            raise ValueError("Clustering needs at least one group and one start")


@dataclass(frozen=True)
class Product:
    """A staffed product and its default capacity plan parameters.

    ``rate_column`` is the base name of its two columns in the rate sheet. If
    ``specialist_campaign`` is set, that queue gets ``specialist_share`` of the product's seats.
    """

    name: str
    rate_column: str
    campaign: str
    seats: int
    leads: float
    dials_per_lead: float
    hit_rate: float
    specialist_campaign: str | None = None
    specialist_share: float | None = None


@dataclass(frozen=True)
class Staffing:
    """Seat valuation parameters and the default seat counts used when no site plan is given."""

    # The core products: rate columns, campaign, seats, leads, dials per lead and hit rate.
    products: tuple[Product, ...] = (
        Product(
            "Core_Product_B",
            "c2o_price",
            "CORE_PRODUCT_B_SSI",
            20,
            40086,
            11.9,
            0.075,
            specialist_campaign="CORE_PRODUCT_B_SSE",
            specialist_share=0.55,
        ),
        Product(
            "Core_Product_A", "c2o_indicaai", "CORE_PRODUCT_A_SS", 16, 54434, 8.1, 0.089
        ),
        Product(
            "Core_Product_C", "c2o_owner", "CORE_PRODUCT_C_SS", 7, 7269, 11.1, 0.09
        ),
    )
    weight_90d: float = 0.6
    weight_30d: float = 0.4
    # Added to the conversion rate in a specialist queue if either grade matches the pattern.
    uplift: float = 0.0095
    eligible_grades: str = "Q1|Q2"
    penalty: float = 0.85
    # Per-campaign overrides for the values derived from the products.
    seats: Mapping[str, int] = field(default_factory=dict)
    connects_per_head: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Streaming:
    """Trigger and micro-batch size settings for the streaming jobs."""

    # A trigger interval such as "5 minutes" keeps a job running; None processes the available
    # data and stops.
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30


@dataclass(frozen=True)
class Storage:
    """Storage layout of the tables maintained by merge and streaming jobs."""

    # Number of lead hash buckets; aim for a few GB each. Cannot change once a table is created.
    lead_buckets: int = 16


@dataclass(frozen=True)
class Settings:
    """Settings shared across jobs. Job-specific parameters are passed as job arguments."""

    scope: Scope = field(default_factory=Scope)
    curves: CurveRules = field(default_factory=CurveRules)
    clustering: Clustering = field(default_factory=Clustering)
    staffing: Staffing = field(default_factory=Staffing)
    streaming: Streaming = field(default_factory=Streaming)
    storage: Storage = field(default_factory=Storage)

    @classmethod
    def from_dict(cls, sections: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Override the defaults from nested mappings, such as a parsed TOML file."""
        defaults = cls()
        _reject_unknown_keys(defaults, sections)
        overrides = {}
        for name, values in sections.items():
            section = getattr(defaults, name)
            _reject_unknown_keys(section, values)
            overrides[name] = replace(
                section, **{k: _freeze_value(k, v) for k, v in values.items()}
            )
        return replace(defaults, **overrides)


def _reject_unknown_keys(section: Any, values: Mapping[str, Any]) -> None:
    unknown_keys = sorted(set(values) - {f.name for f in fields(section)})
    if unknown_keys:
        raise ValueError(
            f"Unknown entries for {type(section).__name__}: {unknown_keys}"
        )


def _freeze_value(name: str, value: Any) -> Any:
    if isinstance(value, list):
        return tuple(_freeze_value(name, item) for item in value)
    record_cls = {"rollups": Rollup, "products": Product}.get(name)
    if record_cls and isinstance(value, Mapping):
        return record_cls(
            **{key: _freeze_value(key, item) for key, item in value.items()}
        )
    return value


DEFAULTS = Settings()

# Default end dates (inclusive) for the analyst scoring periods and the call log.
SCORING_DATE = date(2025, 12, 31)
LAST_CALL_DATE = date(2026, 1, 10)
