"""Column suffixes that distinguish the two sides of a comparison in one flat row."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from pairgauge.functions.values import column


@dataclass(frozen=True)
class ComparisonSide:
    """One side of a comparison. Call it with a base column name to get the suffixed column."""

    suffix: str

    def name(self, base_name: str) -> str:
        return base_name + self.suffix

    def __call__(self, base_name: str) -> Column:
        return column(self.name(base_name))

    def tag(self, df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
        """Add this side's suffix to the given columns (all by default).

        Call this before deriving a column from many others, such as a fingerprint. Spark propagates
        a derived column's constraints for every subset of its renamed inputs, which is exponential.
        """
        to_rename = set(df.columns if names is None else names)
        return df.toDF(
            *(self.name(name) if name in to_rename else name for name in df.columns)
        )

    def untag(self, df: DataFrame) -> DataFrame:
        """Remove this side's suffix from any column names that have it."""
        return df.toDF(*(name.removesuffix(self.suffix) for name in df.columns))

    def plain(self, *names: str) -> list[Column]:
        """Return this side's columns aliased to their base names, for use in ``select``."""
        return [self(name).alias(name) for name in names]


PLAIN = ComparisonSide("")
ER = ComparisonSide("_er")
TRUTH = ComparisonSide("_truth")
