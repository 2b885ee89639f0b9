"""Pack string columns into one tab-separated column to reduce shuffle and sort size.

Spark uses eight bytes for each string's offset and length, and pads the value to a multiple of
eight bytes. For names, states and postal codes, this overhead is larger than the data itself.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.operators.sides import ComparisonSide

_TAB = "\t"
_NULL = "\\N"


class TextColumnPacker:
    """Packs the string-typed ``columns`` of one side's ``table`` into the column ``self.name``.

    ``fold`` and ``unfold`` round-trip losslessly. If a row contains a tab, the null marker or
    invalid UTF-8, its packed column is null and its values go into a fallback array column.
    """

    def __init__(
        self, table: DataFrame, columns: Iterable[str], side: ComparisonSide
    ) -> None:
        dtypes = dict(table.dtypes)
        # Sorting keeps a record's fields adjacent, so repeated records compress as a unit.
        self._texts = sorted(name for name in columns if dtypes.get(name) == "string")
        self._side = side
        self.name = side.name("_line")
        self._apart = side.name("_apart")

    def fold(self, df: DataFrame) -> DataFrame:
        """Replace the string columns, with plain or side-specific names, by the packed column."""
        if not self._texts:
            return df
        cols = list(map(self._side, self._texts))
        packed = F.array_join(F.array(*cols), _TAB, _NULL)
        content = F.concat_ws(" ", *cols)
        is_packable = (
            F.is_valid_utf8(content)
            & ~content.contains(_TAB)
            & ~content.contains(_NULL)
        )
        return (
            self._side.tag(df, self._texts)
            .withColumn(self.name, F.when(is_packable, packed))
            .withColumn(self._apart, F.when(F.isnull(self.name), F.array(*cols)))
            .drop(*map(self._side.name, self._texts))
        )

    def unfold(self, df: DataFrame) -> DataFrame:
        """Unpack into columns with side-specific names, which are null if the side is missing."""
        return self._with_texts(df).drop(self.name, self._apart)

    def derive(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transform that reads the unpacked columns, and keep the result packed."""
        return transform(self._with_texts(df)).drop(*map(self._side.name, self._texts))

    def _with_texts(self, df: DataFrame) -> DataFrame:
        if not self._texts:
            return df
        values = F.transform(
            F.split(self.name, _TAB), lambda value: F.when(value != _NULL, value)
        )
        cols = {
            self._side.name(name): F.col("_texts")[i]
            for i, name in enumerate(self._texts)
        }
        unpacked = df.withColumn("_texts", F.coalesce(values, self._apart))
        return unpacked.withColumns(cols).drop("_texts")
