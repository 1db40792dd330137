"""Per-column min/max ranges, used for data skipping when reading a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class Extent:
    """Per-column ranges, each spanning the min to the max of endpoints stored as strings.

    Nulls match every extent, so a range filter never drops a row because of a null.
    """

    ends: Mapping[str, Sequence[str | None]]

    @staticmethod
    def measures(columns: Sequence[str]) -> list[Column]:
        """Build a [min, max] aggregate for each column's ``ends``, aliased to the column name."""
        return [
            F.array(F.min(c), F.max(c)).cast("array<string>").alias(c) for c in columns
        ]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Extent":
        return cls(df.agg(*cls.measures(columns)).first().asDict())

    def __or__(self, other: "Extent") -> "Extent":
        """Return an extent that covers both operands, keeping only their common columns."""
        common_columns = self.ends.keys() & other.ends.keys()
        return Extent(
            {
                name: [*self.ends[name], *other.ends[name]]
                for name in sorted(common_columns)
            }
        )

    def bounds(self, name: str, data_type: DataType) -> tuple[Column, Column]:
        endpoints = F.array(
            *[F.lit(endpoint).cast(data_type) for endpoint in set(self.ends[name])]
        )
        return F.array_min(endpoints), F.array_max(endpoints)

    def contains(self, schema: StructType) -> Column:
        """Build a range predicate that is never null and is pushed down to the Parquet scan."""

        def in_range(name: str) -> Column:
            if all(endpoint is None for endpoint in self.ends[name]):
                return F.isnull(name)
            return F.isnull(name) | F.col(name).between(
                *self.bounds(name, schema[name].dataType)
            )

        return reduce(and_, map(in_range, self.ends), F.lit(True))
