"""Base DataFrames and fact builders shared by most jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.functions.local_time import local_instant
from dialyield.operators import dimensions
from dialyield.operators.attempts import prepare_attempts
from dialyield.operators.facts import FactBuilder
from dialyield.operators.skew import skew_join
from dialyield.settings import Scope
from dialyield.sources.inputs import Inputs

_ARRIVAL_TIME_COLUMNS = {
    "attempts_raw_data": "ts_loaded",
    "obt_supply": "ts_loaded",
    "mailing": "ts_imported",
}


class CallLog(Inputs):
    """Input tables, with call attempts filtered to the configured scope."""

    @property
    def scope(self) -> Scope:
        """The scope of this run."""
        return self.settings.scope

    @property
    def funnel(self) -> DataFrame:
        """The sales-funnel events."""
        return self["obt_supply"]

    def known_before(self, cutoff_date: date) -> "CallLog":
        """Return a snapshot of the dials, imports and funnel events loaded before ``cutoff_date``."""
        cutoff_ts = local_instant(cutoff_date, self.scope.time_zone)
        tables = {
            name: self[name].filter(F.col(ts_col) < cutoff_ts)
            for name, ts_col in _ARRIVAL_TIME_COLUMNS.items()
        }
        return CallLog(
            self.spark, tables | {"campaign_map": self["campaign_map"]}, self.settings
        )

    @cached_property
    def _prepared(self) -> DataFrame:
        return prepare_attempts(
            self["attempts_raw_data"], self["campaign_map"], self.scope
        )

    def attempts(self, condition: Column | None = None) -> DataFrame:
        """Return prepared attempts, optionally filtered, without deduplicating redelivered rows."""
        return self._prepared if condition is None else self._prepared.filter(condition)

    def facts(self, condition: Column | None = None) -> FactBuilder:
        """Return a fact builder over attempts as delivered, applying ``condition`` before numbering."""
        return FactBuilder.of(self.attempts(condition), self.scope)

    def unique_facts(self, condition: Column | None = None) -> FactBuilder:
        """Return a fact builder with one row per dial, applying ``condition`` before numbering."""
        return FactBuilder.of(self.attempts(condition), self.scope, unique=True)

    def agents(self) -> DataFrame:
        """Return the directory of dialer accounts."""
        return dimensions.build_agent_directory(self["dialer_users"], self.scope)

    def dialled_context(self) -> DataFrame:
        """Return the funnel context for dialled leads."""
        context = dimensions.lead_context(self.funnel, self.scope)
        return context.join(
            dimensions.dialled_leads(self.attempts()), "id_lead", "left_semi"
        )

    def dialled_opportunities(self) -> DataFrame:
        """Return the first opportunities for dialled leads."""
        return skew_join(
            dimensions.first_opportunities(self.funnel, self.scope),
            dimensions.dialled_leads(self.attempts()),
            ["id_lead"],
            "left_semi",
            like=dimensions.opportunity_events(self.funnel, self.scope),
        )
