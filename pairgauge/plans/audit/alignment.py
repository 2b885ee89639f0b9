"""Bringing together the matcher's and the truth's records that share a composite key.

The latest row of each matcher pair meets every truth row with the same key, and a record without a
counterpart stays alone. For an ordinary key all of this happens in one task, after a single shuffle
of each table. A crowded key would overload that task, so its rows take a second plan with the same
result, which reduces the matcher's rows before it moves them and keeps the truth's spread out.

Aligned records hold the matcher's columns under their own names, the truth's with the suffix
``_truth``, both statuses, the matcher row's error class, and ``copies``: the number of equal
records that a row stands for. Where the first plan made them, ``opens_pair`` marks one of the
records of each matcher pair and ``opens_truth_row`` one of each truth row, for counting the inputs.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairgauge.config import AuditConfig
from pairgauge.functions.confusion import error_class
from pairgauge.functions.rule import invert_status_if
from pairgauge.functions.values import all_of, column
from pairgauge.operators.fingerprints import fingerprint, concat_as_text
from pairgauge.operators.joins import anti_join, lookup
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.reshape import union_all
from pairgauge.operators.sides import PLAIN, TRUTH, ComparisonSide
from pairgauge.operators.skew import HotKeys, find_hot_keys
from pairgauge.operators.text_lines import TextColumnPacker
from pairgauge.plans.audit.statuses import classify_pairs, load_er, load_truth
from pairgauge.plans.pairs import IS_EXCEPTION, apply_exceptions, get_exception_pairs
from pairgauge.schema import (
    ERROR_CLASS,
    FINGERPRINT,
    COMPOSITE_KEY,
    KEYS,
    ROW_ID,
    SOURCE_KEY,
    TRUTH_STATUS,
)
from pairgauge.sources.storage import materialize

DUPLICATE_COUNT = "copies"
IS_FIRST_OF_PAIR = "opens_pair"
IS_FIRST_OF_TRUTH_ROW = "opens_truth_row"

_TRUTH_KEYS = tuple(map(TRUTH.name, KEYS))


def build_composite_key(config: AuditConfig, side: ComparisonSide = PLAIN) -> Column:
    """The composite key by which records are aligned."""
    return concat_as_text(map(side.name, config.key_columns), config.separator).alias(
        COMPOSITE_KEY
    )


def align_records(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    config: AuditConfig,
    merge_copies: bool,
) -> DataFrame:
    """The records of both sides; with ``merge_copies``, equal truth rows count as one."""
    sides = _Sides(er, truth, exceptions, config, merge_copies)
    key = build_composite_key(config)
    keys = er.select(key).union(truth.select(key))
    crowds = find_hot_keys(keys, [COMPOSITE_KEY])
    if set(config.key_columns) != set(KEYS):
        # Any other key can part the rows of a pair, or lump any number of pairs together.
        return sides.align_spread_out(crowds)
    if not crowds:
        return sides.align_by_key()
    is_crowded = crowds.include([key])
    ordinary = sides.where(~is_crowded)
    crowded = sides.where(is_crowded)
    # The second plan reads its truth rows several times, and would scan the whole table for each.
    crowded = replace(crowded, truth=materialize(crowded.truth, "crowded"))
    return union_all([ordinary.align_by_key(), crowded.align_spread_out(crowds)])


@dataclass(frozen=True)
class _Sides:
    er: DataFrame
    truth: DataFrame
    exceptions: DataFrame | None
    config: AuditConfig
    merge_copies: bool

    def where(self, condition: Column) -> "_Sides":
        return replace(
            self, er=self.er.where(condition), truth=self.truth.where(condition)
        )

    def align_by_key(self) -> DataFrame:
        """Shuffle each side once, by composite key. All windows and the join share one sort."""
        er = self._identified(
            load_er(self.er, self.config.selected_columns, self.config.rule)
        )
        pairs = get_latest_rows(
            self._by_key(er, PLAIN), [COMPOSITE_KEY, *KEYS], [ROW_ID]
        )
        # Several pairs can share a composite key. Among them, the source key tells which is meant.
        own_status = F.when(
            _has_non_null_keys(PLAIN), F.try_element_at("statuses", F.col(SOURCE_KEY))
        )
        # Every row of a key meets the other side's first row exactly once.
        truth = self._settled_truth().withColumn(
            IS_FIRST_OF_PAIR, _is_first_of_key(_TRUTH_KEYS)
        )
        aligned = (
            pairs.withColumn(IS_FIRST_OF_TRUTH_ROW, _is_first_of_key(KEYS))
            .join(truth.hint("merge"), COMPOSITE_KEY, "full")
            .fillna(True, [IS_FIRST_OF_PAIR, IS_FIRST_OF_TRUTH_ROW])
            .withColumn("own_status", own_status)
            .withColumn(ERROR_CLASS, error_class(truth_status="own_status"))
            .drop("statuses", "own_status")
            .fillna(1, [DUPLICATE_COUNT])
        )
        if not self.merge_copies:
            return aligned
        unfolded = self._line(TRUTH).unfold(self._line(PLAIN).unfold(aligned))
        theirs = map(TRUTH.name, self.config.selected_columns)
        in_order = [
            COMPOSITE_KEY,
            *er.columns,
            IS_FIRST_OF_TRUTH_ROW,
            *theirs,
            *unfolded.columns,
        ]
        return unfolded.select(*map(column, dict.fromkeys(in_order)))

    def align_spread_out(self, crowds: HotKeys) -> DataFrame:
        """Take the matcher's pairs to the truth's rows, by broadcast if they are few enough."""
        config = self.config
        classified = classify_pairs(
            self.er, self.truth, self.exceptions, config.selected_columns, config.rule
        )
        pairs = materialize(self._identified(classified), "pairs")
        truth = self._counted(self._truth_rows())
        compared = lookup(truth, pairs, [COMPOSITE_KEY], crowds=crowds)
        crowded_pairs = find_hot_keys(self.truth, KEYS)
        reviewed = apply_exceptions(
            compared, self.exceptions, crowded_pairs, _TRUTH_KEYS
        )
        extra = anti_join(
            pairs, self.truth.select(build_composite_key(config)), [COMPOSITE_KEY]
        )
        unmarked = dict.fromkeys(
            (IS_FIRST_OF_PAIR, IS_FIRST_OF_TRUTH_ROW), F.lit(None).cast("boolean")
        )
        return union_all(
            [reviewed, extra.withColumn(DUPLICATE_COUNT, F.lit(1))]
        ).withColumns(unmarked)

    def _settled_truth(self) -> DataFrame:
        """The truth partitioned by composite key, with exceptions applied and copies counted.

        Each row has ``statuses``: by source key, the latest status of each pair with its key.
        """
        rows = self._truth_rows().withColumn(IS_EXCEPTION, F.lit(False))
        if self.exceptions is not None:
            # Listed pairs travel as rows of their own, so a list of any size needs no join.
            listed = get_exception_pairs(self.exceptions, _TRUTH_KEYS)
            rows = union_all(
                [rows, listed.select("*", build_composite_key(self.config, TRUTH))]
            )

        in_pair = Window.partitionBy(COMPOSITE_KEY, *_TRUTH_KEYS)
        in_key = Window.partitionBy(COMPOSITE_KEY)
        is_listed = F.max(IS_EXCEPTION).over(in_pair)
        latest = F.max_by(TRUTH_STATUS, TRUTH(ROW_ID)).over(in_pair)
        entry = F.when(_has_non_null_keys(TRUTH), F.struct(TRUTH(SOURCE_KEY), "latest"))
        return (
            self._counted(self._by_key(rows, TRUTH), partitioned=True)
            .withColumns({IS_EXCEPTION: is_listed, "latest": latest})
            .where(F.col(TRUTH_STATUS).isNotNull())
            .withColumn(
                TRUTH_STATUS, invert_status_if(F.col(IS_EXCEPTION), F.col(TRUTH_STATUS))
            )
            .withColumn(
                "latest", invert_status_if(F.col(IS_EXCEPTION), F.col("latest"))
            )
            .withColumn(
                "statuses", F.map_from_entries(F.collect_set(entry).over(in_key))
            )
            .drop(IS_EXCEPTION, "latest")
        )

    def _by_key(self, rows: DataFrame, side: ComparisonSide) -> DataFrame:
        """Identified rows partitioned by composite key; with ``merge_copies``, folded as well.

        Merging copies reads whole rows, so these travel without the key and the fingerprint that
        can be made from them. Other jobs may read only those two, and then no value has to travel.
        """
        if not self.merge_copies:
            return rows.repartition(COMPOSITE_KEY)
        line = self._line(side)
        bare = line.fold(rows.drop(COMPOSITE_KEY, side.name(FINGERPRINT)))
        moved = bare.repartition(build_composite_key(self.config, side))
        return line.derive(moved, lambda unfolded: self._identified(unfolded, side))

    def _line(self, side: ComparisonSide) -> TextColumnPacker:
        values = [name for name in self.config.selected_columns if name not in KEYS]
        return TextColumnPacker(self.truth if side == TRUTH else self.er, values, side)

    def _counted(self, truth: DataFrame, partitioned: bool = False) -> DataFrame:
        """Truth rows with their ``copies``. A row that stands for several has their highest id.

        Rows that are ``partitioned`` by composite key are merged in the sort that the join needs
        anyway. Grouping them would hold each row twice more.
        """
        if not self.merge_copies:
            return truth.withColumn(DUPLICATE_COUNT, F.lit(1))
        row_id = TRUTH.name(ROW_ID)
        names = [name for name in truth.columns if name != row_id]
        content = list(map(column, names))
        copies = F.count("*")
        if not partitioned:
            return truth.groupBy(*content).agg(
                F.max(row_id).alias(row_id), copies.alias(DUPLICATE_COUNT)
            )
        keys_first = map(column, dict.fromkeys([COMPOSITE_KEY, *_TRUTH_KEYS, *names]))
        equal = Window.partitionBy(*keys_first).orderBy(F.desc(row_id))
        all_equal = equal.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            truth.withColumns(
                {
                    "_age": F.row_number().over(equal),
                    DUPLICATE_COUNT: copies.over(all_equal),
                }
            )
            .where(F.col("_age") == 1)
            .select(*content, row_id, DUPLICATE_COUNT)
        )

    def _truth_rows(self) -> DataFrame:
        """Every truth row, with the status that the rule gives it before any exception."""
        rows = load_truth(
            self.truth, None, self.config.selected_columns, self.config.rule
        )
        return self._identified(rows, TRUTH)

    def _identified(self, rows: DataFrame, side: ComparisonSide = PLAIN) -> DataFrame:
        """The rows under a side's column names, with their composite key and fingerprint."""
        config = self.config
        tagged = side.tag(rows, (ROW_ID, *config.selected_columns))
        hashed = fingerprint(
            tagged, map(side.name, config.selected_columns), config.separator
        )
        return tagged.select(
            "*", build_composite_key(config, side), hashed.alias(side.name(FINGERPRINT))
        )


def _is_first_of_key(pair_keys: tuple[str, ...]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(COMPOSITE_KEY).orderBy(*pair_keys)) == 1
    )


def _has_non_null_keys(side: ComparisonSide) -> Column:
    return all_of(side(key).isNotNull() for key in KEYS)
