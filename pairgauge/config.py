"""Match rule and audit configuration. Both are immutable; overrides return copies."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from pathlib import Path
from typing import Any

from pairgauge.schema import (
    ER_TABLE,
    EXCEPTION_TABLE,
    KEYS,
    NAME_COLUMNS,
    PAIR_COLUMNS,
    ROW_ID,
    THRESHOLDS,
    TRUTH_TABLE,
)


class ConfigError(ValueError):
    """Raised when the configuration is inconsistent or incompatible with the input tables."""


def parse_column_names(names: str | Iterable[str]) -> tuple[str, ...]:
    """Parse column names from an iterable or a comma-separated string."""
    if isinstance(names, str):
        return tuple(name.strip() for name in names.split(",") if name.strip())
    return tuple(names)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a scored pair is a match. Defaults to the standard rule."""

    er_score_threshold: float = 0.8
    er_score_min: float = 0.6
    first_name_score: float = 0.12
    last_name_score: float = 0.12
    middle_name_score: float = 0.02
    city_score: float = 0.08
    address_line_score: float = 0.14
    state_score: float = 0.05
    postal_code_score: float = 0.11


STANDARD_RULE = MatchRule()

# Column name reported for each digit of a mismatch code, by position.
DEFAULT_LOOKUP = (
    "source_primary_key",
    "target_primary_key",
    "source_first_name",
    "target_first_name",
    "source_last_name",
    "target_last_name",
    "source_address_line",
    "target_address_line",
    "source_city",
    "target_city",
    "source_middle_name",
    "target_middle_name",
    "source_postal_code",
    "target_postal_code",
    "source_state",
    "target_state",
    "source_suffix",
    "target_suffix",
    "target_entity_id",
    "er_score",
    "er_rank",
    "match_status_er",
    "match_status_manual",
    "error_matrix",
)

# Report columns, in output order.
DEFAULT_REPORT_COLUMNS = (
    "source_primary_key",
    "target_primary_key",
    "target_entity_id",
    "human_review",
    "match_status_er",
    "match_status_manual",
    "error_matrix",
    "mismatches_code",
    "mismatches_columns",
    "mismatch_deviation",
    "mismatch_type",
    "validation_status",
    "batch_id",
)

_COLUMN_SETTINGS = (
    "selected_columns",
    "key_columns",
    "name_columns",
    "lookup",
    "report_columns",
)


@dataclass(frozen=True)
class AuditConfig:
    """Audit input, comparison and report settings. Column lists may be comma-separated strings.

    Attributes:
        er_table: catalog table or view with the matcher's output.
        truth_table: catalog table or view with the reviewed ground truth.
        exception_table: table of pairs whose truth status inverts the rule's decision, or None.
        exception_pairs: additional exception pairs, as (source key, target key) tuples.
        rule: thresholds applied to both sides.
        selected_columns: columns to fingerprint and compare, one mismatch code digit each.
        key_columns: columns concatenated to form the join key between the two sides.
        name_columns: columns treated as equal when their values share a token.
        lookup: column name for each mismatch code digit; digits beyond the list are unnamed.
        report_columns: columns to include in the report.
        sequence_column: ordering column used to select the latest row per pair. If None, one
            row per pair is selected deterministically by content hash.
        separator: delimiter between values in keys and fingerprints.
        one_sided_digits: number of zeros in the mismatch code of an extra or missing record.
        names_by_word: whether to compare names by case-insensitive Unicode words instead of
            splitting on characters outside a-z.
        fill_blanks: whether to replace null and '' with 'null' in non-key columns before comparing.
        identify_missing: whether missing records show the ground truth keys and entity id instead
            of nulls.
        keep_null_keys: whether to keep mismatches with a null source key in the result.
    """

    er_table: str = ER_TABLE
    truth_table: str = TRUTH_TABLE
    exception_table: str | None = EXCEPTION_TABLE
    exception_pairs: tuple[tuple[str, str], ...] = ()
    rule: MatchRule = STANDARD_RULE
    selected_columns: tuple[str, ...] = PAIR_COLUMNS
    key_columns: tuple[str, ...] = KEYS
    name_columns: tuple[str, ...] = NAME_COLUMNS
    lookup: tuple[str, ...] = DEFAULT_LOOKUP
    report_columns: tuple[str, ...] = DEFAULT_REPORT_COLUMNS
    sequence_column: str | None = ROW_ID
    separator: str = "-"
    one_sided_digits: int = 21
    names_by_word: bool = False
    fill_blanks: bool = False
    identify_missing: bool = False
    keep_null_keys: bool = False

    def __post_init__(self) -> None:
        for name in _COLUMN_SETTINGS:
            object.__setattr__(self, name, parse_column_names(getattr(self, name)))
        object.__setattr__(
            self, "exception_pairs", tuple(map(tuple, self.exception_pairs or ()))
        )

        for name in ("key_columns", "lookup", "report_columns"):
            if not getattr(self, name):
                raise ConfigError(f"{name} must name at least one column")
        if len(set(self.selected_columns)) < len(self.selected_columns):
            raise ConfigError("selected_columns names a column twice")
        if missing_keys := sorted(
            {*KEYS, *self.key_columns} - set(self.selected_columns)
        ):
            raise ConfigError(
                f"selected_columns must include {', '.join(missing_keys)}"
            )
        if any(len(pair) != 2 for pair in self.exception_pairs):
            raise ConfigError(
                "each of exception_pairs must be a source key and a target key"
            )
        if self.one_sided_digits < 1:
            raise ConfigError("one_sided_digits must be at least 1")

    def override(self, **settings: Any) -> AuditConfig:
        """Return a copy with the given overrides. Individual thresholds can be set by name."""
        thresholds = {
            name: float(settings.pop(name)) for name in THRESHOLDS if name in settings
        }
        if unknown := sorted(set(settings) - {field.name for field in fields(self)}):
            raise ConfigError(f"unknown settings: {', '.join(unknown)}")
        rule = settings.pop("rule", self.rule)
        if not isinstance(rule, MatchRule):
            raise ConfigError(
                "rule must be a MatchRule; set single thresholds by their own names"
            )
        return replace(self, rule=replace(rule, **thresholds), **settings)

    @classmethod
    def from_file(cls, path: str | Path) -> AuditConfig:
        """Load overrides from a JSON file and apply them to the defaults."""
        try:
            settings = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise ConfigError(f"cannot read the settings in {path}: {error}") from error
        return cls().override(**settings)


DEFAULT_CONFIG = AuditConfig()
