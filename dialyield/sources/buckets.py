"""Hash partitioning of stored tables by lead ID."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_PREFIX = "lead_bucket_of_"


@dataclass(frozen=True)
class LeadBuckets:
    """Hashes each lead into one of ``count`` buckets so that reads by lead can prune partitions."""

    count: int

    @property
    def name(self) -> str:
        """Partition column name. Encodes the bucket count, which is fixed at table creation."""
        return f"{_BUCKET_PREFIX}{self.count}"

    def column(self) -> Column:
        """Return the bucket expression for ``id_lead``. Null IDs also map to a bucket."""
        return F.pmod(F.hash("id_lead"), self.count).alias(self.name)

    def holding(self, leads: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs of the given leads."""
        return sorted(
            bucket for (bucket,) in leads.select(self.column()).distinct().collect()
        )

    def check(self, stored_names: Iterable[str]) -> None:
        """Raise ValueError if a directory or column name encodes a different bucket count."""
        for name in stored_names:
            if name.startswith(_BUCKET_PREFIX) and name.partition("=")[0] != self.name:
                raise ValueError(
                    f"The table is stored by {name}, not in {self.count} buckets"
                )
